-- uses: enriched_views
SELECT batch_date, count(*) AS row_count,
    avg((app_segment = 'Uncategorized')::INT) AS no_segment_rate,
    avg((device_manufacturer = 'Unknown Manufacturer')::INT) AS no_manufacturer_rate,
    avg((device_country = 'Unknown')::INT) AS no_country_rate
FROM enriched_views
GROUP BY batch_date
