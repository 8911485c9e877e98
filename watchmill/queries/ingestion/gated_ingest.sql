-- uses: validate_landing_files
WITH decided AS (
    SELECT *, CASE WHEN name_ok THEN try_strptime(left(file_name, 8), '%Y%m%d')::DATE END AS file_date,
        max(uploaded_at) FILTER (accepted) OVER same_name AS promoted_at,
        arg_max(line_count, uploaded_at) FILTER (accepted) OVER same_name AS promoted_lines
    FROM validate_landing_files WINDOW same_name AS (PARTITION BY file_name)
), archived AS (
    SELECT file_date, count(DISTINCT line_no) AS archived_lines FROM bronze_events GROUP BY ALL
)
SELECT file_name, uploaded_at,
    CASE WHEN NOT accepted THEN 'rejected' WHEN uploaded_at = promoted_at THEN 'promoted'
        ELSE 'superseded' END AS decision,
    CASE WHEN NOT name_ok THEN 'bad_name' WHEN corrupt_lines > 0 THEN 'corrupt_lines'
        WHEN object_lines = 0 THEN 'no_events' END AS reject_reason,
    file_date,
    CASE WHEN promoted_lines IS NOT NULL THEN 'landing' WHEN archived_lines IS NOT NULL THEN 'bronze'
        WHEN name_ok THEN 'none' END AS day_source,
    CASE WHEN name_ok THEN coalesce(promoted_lines, archived_lines, 0) END AS day_lines
FROM decided LEFT JOIN archived USING (file_date)
