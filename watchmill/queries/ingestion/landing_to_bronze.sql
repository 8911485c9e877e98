-- uses: daily_files
WITH archived AS (
    SELECT file_date, count(DISTINCT line_no) AS archived_lines FROM bronze_events GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date
    FROM (SELECT file_date FROM archived UNION SELECT file_date FROM daily_files)
)
SELECT file_date,
    CASE WHEN file_name IS NOT NULL THEN 'promoted'
        WHEN archived_lines IS NOT NULL THEN 'in_bronze'
        ELSE 'skipped' END AS status,
    file_name IS NOT NULL AND archived_lines IS NOT NULL AS replaced,
    CASE WHEN status <> 'skipped'
        THEN strftime(file_date, 'bronze/year=%Y/month=%m/day=%d') END AS bronze_folder,
    coalesce(line_count, archived_lines, 0) AS line_count
FROM calendar
LEFT JOIN daily_files USING (file_date)
LEFT JOIN archived USING (file_date)
