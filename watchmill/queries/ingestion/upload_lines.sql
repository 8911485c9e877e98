-- Every landing line with its file's date, whether its upload is the latest, and its kind.
SELECT *,
    CASE WHEN regexp_full_match(file_name, '[0-9]{8}\.json')
        THEN try_strptime(left(file_name, 8), '%Y%m%d')::DATE END AS file_date,
    uploaded_at = max(uploaded_at) OVER (PARTITION BY file_name) AS is_latest,
    trim(line_text, ' ') = '' AS is_blank,
    CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
        THEN line_text END AS object
FROM landing_lines
