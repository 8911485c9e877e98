-- uses: complete_rows
SELECT *, rows_before - rows_after AS rows_removed
FROM (SELECT (SELECT count(*) FROM bronze_events) AS rows_before, count(*) AS rows_after
    FROM complete_rows)
