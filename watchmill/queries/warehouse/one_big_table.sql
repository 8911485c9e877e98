-- uses: fact_views, dim_date, dim_device, dim_app, dim_contract
SELECT fact_view_key, duration_seconds, duration_seconds / 60 AS duration_minutes,
    full_date AS event_date, day_of_week, month, year_number, quarter_of_year,
    device_mac, manufacturer, country_code AS device_origin, device_type,
    app_name, app_category, contract_id, customer_segment
FROM fact_views
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_device USING (device_key)
LEFT JOIN dim_app USING (app_key)
LEFT JOIN dim_contract USING (contract_key)
