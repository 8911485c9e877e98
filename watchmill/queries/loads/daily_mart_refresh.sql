-- uses: reload_viewing_history
SELECT md5(batch_date || '-' || coalesce(app_name, '_dbt_utils_surrogate_key_null_')) AS pk,
    batch_date, app_name, count(*) AS total_sessions,
    count(DISTINCT contract_id) AS unique_contracts, count(DISTINCT device_mac) AS unique_devices,
    sum(total_duration_seconds)::BIGINT AS total_seconds,
    (total_seconds + 18) // 36 / 100 AS total_hours,
    (total_seconds * 10 + total_sessions * 3) // (total_sessions * 6) / 100
        AS avg_minutes_per_session,
    batch_date IN (SELECT batch_date FROM landing_silver) AS refreshed
FROM reload_viewing_history
WHERE NOT is_fraudulent
GROUP BY batch_date, app_name
