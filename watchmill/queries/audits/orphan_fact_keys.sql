-- uses: fact_views_merge, reload_viewing_history, dim_date
WITH valid AS (
    SELECT * FROM reload_viewing_history WHERE NOT is_fraudulent
), orphans (key_column, key_value, seconds) AS (
    SELECT 'app_key', app_key, duration_seconds
    FROM fact_views_merge ANTI JOIN valid ON app_key = md5(app_name)
    UNION ALL SELECT 'contract_key', contract_key, duration_seconds
    FROM fact_views_merge ANTI JOIN valid ON contract_key = md5(contract_id)
    UNION ALL SELECT 'device_key', device_key, duration_seconds
    FROM fact_views_merge ANTI JOIN valid ON device_key = md5(device_mac)
    UNION ALL SELECT 'date_key', date_key::VARCHAR, duration_seconds
    FROM fact_views_merge ANTI JOIN dim_date USING (date_key)
)
SELECT key_column, key_value, count(*) AS fact_rows, sum(seconds)::BIGINT AS total_seconds
FROM orphans
GROUP BY ALL
