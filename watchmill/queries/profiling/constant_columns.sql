WITH columns (column_name, distinct_values, null_rows, smallest) AS (
    SELECT '_index', count(DISTINCT [_index]), count(*) - count(_index), min(_index)
    FROM bronze_events
    UNION ALL
    SELECT '_score', count(DISTINCT [_score]), count(*) - count(_score), min(_score)::VARCHAR
    FROM bronze_events
)
SELECT column_name, distinct_values, null_rows, distinct_values = 1 AS is_constant,
    CASE WHEN is_constant THEN smallest END AS constant_value
FROM columns
