-- uses: clean_events
SELECT decile, count(*) AS session_count, min(seconds) AS min_seconds, max(seconds) AS max_seconds,
    sum(seconds)::BIGINT AS total_seconds,
    100 * sum(seconds) / sum(sum(seconds)) OVER () AS share_pct
FROM (SELECT seconds, ntile(10) OVER (ORDER BY seconds)::INT AS decile FROM clean_events)
GROUP BY decile
