-- uses: bronze_to_silver
SELECT batch_date, event_id, contract_id, device_flag,
    CASE WHEN contract_id IS NOT NULL
        THEN count(DISTINCT device_mac) OVER (PARTITION BY contract_id) END AS period_devices,
    coalesce(period_devices >= 5, false) AS is_fraud_suspect
FROM bronze_to_silver
