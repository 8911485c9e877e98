-- uses: clean_events
SELECT coalesce(region_name, 'Unknown') AS region_name, count(*) AS session_count,
    count(DISTINCT contract_id) AS unique_contracts, sum(seconds) / 3600 AS total_hours,
    100 * count(*) / sum(count(*)) OVER () AS session_share_pct
FROM clean_events LEFT JOIN contract_regions ON prefix = left(contract_id, 2)
GROUP BY 1
