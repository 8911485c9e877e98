-- uses: valid_contract_rows
SELECT contract_id, count(DISTINCT event_date) FILTER (daily_devices > 10) AS suspect_days,
    min(event_date) FILTER (daily_devices > 10) AS first_suspect_date,
    max(event_date) FILTER (daily_devices > 10) AS last_suspect_date,
    max(daily_devices) AS max_daily_devices, count(DISTINCT device_mac) AS period_devices,
    count(*) FILTER (daily_devices > 10) AS flagged_rows
FROM valid_contract_rows
GROUP BY contract_id
HAVING suspect_days > 0
