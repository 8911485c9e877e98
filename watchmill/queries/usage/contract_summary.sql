-- uses: clean_events
WITH favourites AS (
    SELECT contract_id, coalesce(segment, 'Uncategorized') AS top_segment
    FROM clean_events LEFT JOIN app_segments ON apps = app_name
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY sum(seconds) DESC, top_segment) = 1
)
SELECT contract_id, coalesce(region_name, 'Unknown') AS region_name,
    min(event_date) AS first_date, max(event_date) AS last_date,
    count(DISTINCT event_date) AS active_days, count(DISTINCT device_mac) AS device_count,
    count(*) AS session_count, sum(seconds)::BIGINT AS total_seconds, top_segment
FROM clean_events
JOIN favourites USING (contract_id)
LEFT JOIN contract_regions ON prefix = left(contract_id, 2)
GROUP BY ALL
