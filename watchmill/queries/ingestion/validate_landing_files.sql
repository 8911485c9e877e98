-- uses: upload_lines
SELECT file_name, uploaded_at, file_date IS NOT NULL AS name_ok, is_latest,
    count(*) AS line_count,
    count(*) FILTER (is_blank) AS blank_lines,
    count(object) AS object_lines,
    count(*) FILTER (object IS NULL AND NOT is_blank) AS corrupt_lines,
    count(object) FILTER (
        (object ->> '$._id') IS NULL
        OR (object ->> '$._source.Contract') IS NULL
        OR (object ->> '$._source.Mac') IS NULL
        OR (object ->> '$._source.TotalDuration') IS NULL
        OR (object ->> '$._source.AppName') IS NULL
    ) AS incomplete_lines,
    count(*) FILTER (
        NOT regexp_full_match(object ->> '$._source.TotalDuration', '[0-9]+')
    ) AS non_digit_durations,
    name_ok AND corrupt_lines = 0 AND object_lines > 0 AS accepted
FROM upload_lines
GROUP BY file_name, uploaded_at, file_date, is_latest
