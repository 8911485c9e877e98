-- uses: silver_by_origin
SELECT origin, md5(event_id) AS fact_view_key, md5(contract_id) AS contract_key,
    md5(coalesce(app_name, '_dbt_utils_surrogate_key_null_')) AS app_key,
    md5(device_mac) AS device_key, batch_date::INT AS date_key, total_duration_seconds,
    round(total_duration_seconds / 60, 2) AS total_duration_minutes,
    total_duration_seconds AS duration_seconds
FROM silver_by_origin
WHERE NOT is_fraudulent
