-- uses: complete_rows
SELECT subset, count(total_duration) AS row_count, avg(total_duration) AS mean_seconds,
    stddev_samp(total_duration) AS stddev_seconds,
    min(total_duration) AS min_seconds, max(total_duration) AS max_seconds,
    stddev_seconds / nullif(mean_seconds, 0) AS variation,
    count(*) FILTER (total_duration = 86400) AS at_cap_rows
FROM (VALUES ('all'), ('valid'), ('invalid')) AS subsets (subset)
LEFT JOIN complete_rows
    ON subset = 'all' OR (subset = 'valid') = (total_duration BETWEEN 1 AND 86400)
GROUP BY subset
