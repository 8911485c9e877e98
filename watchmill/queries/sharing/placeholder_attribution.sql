-- uses: bronze_to_silver, valid_contract_rows
WITH unowned AS (
    SELECT device_mac, event_date, count(*) AS row_count,
        sum(if(total_duration_seconds BETWEEN 1 AND 86400, total_duration_seconds, 0))::BIGINT
            AS valid_seconds
    FROM bronze_to_silver ANTI JOIN valid_contract_rows USING (contract_id)
    WHERE regexp_full_match(device_mac, '[[:xdigit:]]{12}')
    GROUP BY ALL
), owned AS (
    SELECT device_mac AS device, event_date AS seen_on, list(DISTINCT contract_id) AS contracts
    FROM valid_contract_rows
    GROUP BY ALL
)
SELECT unowned.*,
    CASE WHEN contracts IS NULL THEN 'unknown' WHEN len(contracts) > 1 THEN 'ambiguous'
        ELSE 'attributed' END AS status,
    CASE WHEN len(contracts) = 1 THEN contracts[1] END AS contract_id,
    (event_date - seen_on)::INTEGER AS days_since_seen
FROM unowned ASOF LEFT JOIN owned ON device_mac = device AND event_date >= seen_on
