-- uses: raw_cells
SELECT column_name, count(file_date) AS total_rows,
    count(file_date) FILTER (coalesce(trim(value, ' '), '') = '') AS missing_count,
    coalesce(100 * missing_count / nullif(total_rows, 0), 0) AS missing_pct,
    count(DISTINCT value) AS distinct_count
FROM unnest(['_index', '_type', '_id', 'Contract', 'Mac', 'TotalDuration', 'AppName', 'file_date'])
    AS listed (column_name)
LEFT JOIN raw_cells USING (column_name)
GROUP BY column_name
