-- uses: upload_lines
SELECT file_name, file_date, uploaded_at, count(*) AS line_count,
    sum(strlen(line_text) + 1)::BIGINT AS size_bytes
FROM upload_lines
WHERE is_latest AND file_date IS NOT NULL
GROUP BY ALL
