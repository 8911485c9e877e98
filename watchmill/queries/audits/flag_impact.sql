-- uses: bronze_to_silver
SELECT batch_date, app_name, count(*) AS session_count,
    count(*) FILTER (NOT is_fraudulent) AS clean_sessions,
    sum(seconds) / 3600 AS total_hours,
    sum(if(is_fraudulent, 0, seconds)) / 3600 AS clean_hours,
    sum(if(fraud_reasons = 'Too many devices', seconds, 0)) / 3600 AS sharing_hours,
    100 * sum(if(is_fraudulent, seconds, 0)) / nullif(sum(seconds), 0) AS flagged_hours_pct
FROM (
    SELECT *, if(total_duration_seconds BETWEEN 1 AND 86400, total_duration_seconds, 0) AS seconds
    FROM bronze_to_silver
)
GROUP BY batch_date, app_name
