-- uses: complete_rows
SELECT _type, app_name, count(*) AS row_count,
    coalesce(lower(_type) <> lower(app_name), false) AS is_mismatch
FROM complete_rows
GROUP BY _type, app_name
