-- uses: valid_contract_rows
SELECT event_date, contract_id, daily_devices AS device_count, count(*) AS row_count,
    coalesce(sum(total_duration_seconds) FILTER (fraud_reasons IN ('', 'Too many devices')), 0)::BIGINT
        AS clean_seconds
FROM valid_contract_rows
GROUP BY ALL
