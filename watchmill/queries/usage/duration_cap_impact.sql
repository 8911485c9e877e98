-- uses: clean_events
SELECT batch_date, app_name, count(*) AS session_count,
    count(*) FILTER (seconds = 86400) AS capped_sessions,
    100 * coalesce(sum(seconds) FILTER (seconds = 86400), 0) / sum(seconds) AS capped_hours_pct,
    avg(seconds) / 60 AS avg_minutes,
    avg(seconds) FILTER (seconds < 86400) / 60 AS avg_minutes_below_cap
FROM clean_events
GROUP BY batch_date, app_name
