-- uses: clean_events
SELECT coalesce(segment, 'Uncategorized') AS app_segment, count(*) AS session_count,
    count(DISTINCT contract_id) AS unique_contracts, sum(seconds) / 3600 AS total_hours,
    100 * count(*) / sum(count(*)) OVER () AS session_share_pct,
    100 * sum(seconds) / sum(sum(seconds)) OVER () AS hours_share_pct
FROM clean_events LEFT JOIN app_segments ON apps = app_name
GROUP BY 1
