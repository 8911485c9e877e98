-- uses: flat_events
WITH judged AS (
    SELECT *,
        _id IS NOT NULL
        AND regexp_full_match(contract, '[A-Z]{2,5}[0-9]+')
        AND regexp_full_match(mac, '[[:xdigit:]]{12}|([[:xdigit:]]{2}:){5}[[:xdigit:]]{2}')
        AND total_duration BETWEEN 1 AND 86400
        AND app_name IS DISTINCT FROM 'BHD' AS accepted
    FROM flat_events
)
SELECT file_date, coalesce(segment, 'Uncategorized') AS app_segment, count(*) AS arrived_rows,
    count(*) FILTER (accepted) AS accepted_rows, arrived_rows - accepted_rows AS rejected_rows,
    coalesce(sum(total_duration) FILTER (accepted), 0)::BIGINT AS accepted_seconds
FROM judged LEFT JOIN app_segments ON apps = app_name
GROUP BY 1, 2
