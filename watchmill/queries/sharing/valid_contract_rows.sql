-- uses: bronze_to_silver
SELECT *, count(DISTINCT device_mac) OVER (PARTITION BY contract_id, event_date) AS daily_devices
FROM bronze_to_silver
WHERE regexp_full_match(contract_id, '[A-Z]{2,5}[0-9]+')
