-- uses: flat_events
WITH days AS (
    SELECT file_date, avg(total_duration) AS mean
    FROM flat_events
    WHERE total_duration BETWEEN 1 AND 86400
    GROUP BY ALL
)
SELECT today.file_date, today.mean AS avg_duration, avg(earlier.mean) AS baseline,
    count(earlier.mean)::INT AS baseline_days, today.mean / baseline AS ratio,
    coalesce(ratio < 0.85, false) AS is_alert
FROM days AS today
LEFT JOIN days AS earlier ON today.file_date - earlier.file_date BETWEEN 1 AND 7
GROUP BY today.file_date, today.mean
