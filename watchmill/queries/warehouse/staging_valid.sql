-- uses: staging_all
SELECT event_id, contract_id, device_mac, app_name, total_duration_seconds, total_duration_minutes,
    batch_date, view_year, view_month, view_day
FROM staging_all
WHERE NOT is_fraudulent
