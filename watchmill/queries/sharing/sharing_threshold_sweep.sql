-- uses: contract_daily_devices
SELECT threshold::INT AS threshold, count(contract_id) AS contract_days,
    count(DISTINCT contract_id) AS contracts, coalesce(sum(row_count), 0)::BIGINT AS flagged_rows,
    coalesce(sum(clean_seconds), 0)::BIGINT AS lost_seconds
FROM generate_series(1, 20) AS thresholds (threshold)
LEFT JOIN contract_daily_devices ON device_count > threshold
GROUP BY threshold
