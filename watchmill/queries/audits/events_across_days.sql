-- uses: bronze_to_silver
SELECT event_id, count(*) AS day_count, min(event_date) AS first_date, max(event_date) AS last_date,
    count(*) FILTER (NOT is_fraudulent) AS clean_days,
    count(DISTINCT row(contract_id, device_mac, app_name, total_duration_seconds)) > 1
        AS values_differ,
    coalesce(sum(total_duration_seconds) FILTER (NOT is_fraudulent AND recency > 1), 0)::BIGINT
        AS overcounted_seconds
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY event_id, is_fraudulent ORDER BY event_date DESC) AS recency
    FROM bronze_to_silver
    WHERE event_id IS NOT NULL
)
GROUP BY event_id
HAVING count(*) > 1
