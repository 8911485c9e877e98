-- uses: raw_cells
SELECT column_name AS field_name, value AS key_value, count(*) AS approx_rows
FROM raw_cells
WHERE column_name IN ('Contract', 'Mac') AND value IS NOT NULL
GROUP BY ALL
HAVING count(*) * 10000 > (SELECT count(*) FROM bronze_events)
