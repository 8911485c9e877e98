-- uses: clean_events
SELECT batch_date, ranked_by, app_name, count(*) AS session_count,
    sum(seconds)::BIGINT AS total_seconds, avg(seconds) / 60 AS avg_minutes
FROM clean_events, (VALUES ('total'), ('per_session')) AS rankings (ranked_by)
WHERE app_name IS NOT NULL
GROUP BY batch_date, ranked_by, app_name
QUALIFY row_number() OVER (
    PARTITION BY batch_date, ranked_by
    ORDER BY CASE ranked_by WHEN 'total' THEN sum(seconds) ELSE avg(seconds) END DESC, app_name
) = 1
