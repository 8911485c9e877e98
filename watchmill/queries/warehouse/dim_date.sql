SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS full_date, monthname(day) AS month,
    (dayofweek(day) + 1)::INT AS day_of_week, dayofmonth(day)::INT AS day_of_month,
    weekofyear(day)::INT AS week_of_year, quarter(day)::INT AS quarter_of_year,
    year(day)::INT AS year_number, false AS is_holiday,
    day::DATE IN (SELECT file_date FROM bronze_events) AS has_logs
FROM generate_series(DATE '2022-04-01', DATE '2022-04-30', INTERVAL 1 DAY) AS days (day)
