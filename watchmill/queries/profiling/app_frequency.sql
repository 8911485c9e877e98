-- uses: complete_rows
SELECT upper(app_name) AS app_name, count(*) AS row_count,
    100 * count(*) / (SELECT count(*) FROM complete_rows) AS share_pct
FROM complete_rows
GROUP BY 1
