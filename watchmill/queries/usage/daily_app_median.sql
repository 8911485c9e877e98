-- uses: clean_events
SELECT batch_date, app_name, count(*) AS session_count, median(seconds) / 60 AS p50_minutes,
    avg(seconds) / 60 AS avg_minutes
FROM clean_events
GROUP BY batch_date, app_name
