-- uses: one_big_table
SELECT grouping(app_category, manufacturer, day_of_week)::INT AS rolled_up,
    app_category, manufacturer, day_of_week, count(*) AS session_count,
    count(DISTINCT contract_id) AS unique_contracts, sum(duration_seconds) / 3600 AS total_hours
FROM one_big_table
GROUP BY CUBE (app_category, manufacturer, day_of_week)
HAVING count(*) > 0
