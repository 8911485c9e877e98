-- uses: clean_events
SELECT rtrim(contract_id[3:], '0123456789') AS plan_code, count(*) AS session_count,
    count(DISTINCT contract_id) AS unique_contracts, sum(seconds) / 3600 AS total_hours,
    100 * count(*) / sum(count(*)) OVER () AS session_share_pct,
    100 * sum(seconds) / sum(sum(seconds)) OVER () AS hours_share_pct
FROM clean_events
GROUP BY plan_code
