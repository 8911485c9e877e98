-- uses: valid_contract_rows
SELECT contract_id, device_mac, min(event_date) AS first_date, max(event_date) AS last_date,
    count(DISTINCT event_date) AS active_days
FROM valid_contract_rows
WHERE regexp_full_match(device_mac, '[[:xdigit:]]{12}')
GROUP BY ALL
