-- uses: staging_valid, cleaned_register
SELECT event_id, contract_id, device_mac, left(device_mac, 6) AS mac_oui, app_name,
    total_duration_seconds, total_duration_minutes, batch_date, view_year, view_month, view_day,
    coalesce(segment, 'Uncategorized') AS app_segment,
    coalesce(manufacturer, 'Unknown Manufacturer') AS device_manufacturer,
    coalesce(country_code, 'Unknown') AS device_country
FROM staging_valid
LEFT JOIN app_segments ON apps = app_name
LEFT JOIN cleaned_register ON oui_hex = left(device_mac, 6)
