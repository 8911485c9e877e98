-- uses: complete_rows
WITH in_range AS (
    SELECT * FROM complete_rows WHERE total_duration BETWEEN 1 AND 86400
), real_apps AS (
    SELECT * FROM in_range WHERE app_name <> 'BHD'
), steps (step_no, step_name, rows_left) AS (
    SELECT 1, 'landing', count(*) FROM bronze_events
    UNION ALL SELECT 2, 'complete', count(*) FROM complete_rows
    UNION ALL SELECT 3, 'valid_duration', count(*) FROM in_range
    UNION ALL SELECT 4, 'not_test_app', count(*) FROM real_apps
    UNION ALL SELECT 5, 'valid_contract', count(*) FROM real_apps
    WHERE regexp_full_match(contract, '[A-Z]{2,4}[0-9]+')
)
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY step_no) - rows_left, 0) AS rows_removed,
    100 * rows_left / nullif(max(rows_left) OVER (), 0) AS retained_pct
FROM steps
