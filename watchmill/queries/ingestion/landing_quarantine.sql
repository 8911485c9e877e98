-- uses: upload_lines
SELECT file_name, line_no, line_text, file_date
FROM upload_lines
WHERE is_latest AND file_date IS NOT NULL AND object IS NULL AND NOT is_blank
