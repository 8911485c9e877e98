-- uses: clean_events, reload_viewing_history
SELECT md5(event_id) AS fact_key, event_id, md5(app_name) AS app_key, md5(device_mac) AS device_key,
    md5(contract_id) AS contract_key, batch_date AS date_key, total_duration_seconds,
    round(total_duration_seconds / 60, 2) AS total_duration_minutes
FROM (
    SELECT * FROM clean_events
    UNION ALL BY NAME
    SELECT * FROM reload_viewing_history
    WHERE NOT is_fraudulent AND batch_date > (SELECT coalesce(max(batch_date), '') FROM clean_events)
)
