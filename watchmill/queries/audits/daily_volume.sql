-- uses: complete_rows
WITH raw AS (
    SELECT file_date, count(*) AS record_count FROM bronze_events GROUP BY ALL
), complete AS (
    SELECT file_date, count(*) AS kept, avg(total_duration) AS mean FROM complete_rows GROUP BY ALL
)
SELECT raw.file_date, raw.record_count, coalesce(kept, 0) AS complete_count, mean AS avg_duration,
    100 * (raw.record_count - earlier.record_count) / earlier.record_count AS change_pct
FROM raw
LEFT JOIN complete ON complete.file_date = raw.file_date
LEFT JOIN raw AS earlier ON earlier.file_date = raw.file_date - 1
