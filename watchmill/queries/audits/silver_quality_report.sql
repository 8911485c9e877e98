-- uses: bronze_to_silver
SELECT coalesce(batch_date, 'ALL') AS batch_date, count(*) AS total_rows,
    count(*) FILTER (NOT is_fraudulent) AS valid_rows,
    count(*) FILTER (is_fraudulent) AS fraudulent_rows,
    count(*) FILTER (device_flag = 'normal') AS normal_rows,
    count(*) FILTER (device_flag = 'multi_device') AS multi_device_rows,
    count(*) FILTER (device_flag = 'fraud_suspect') AS fraud_suspect_rows,
    min(event_date) AS min_event_date, max(event_date) AS max_event_date
FROM bronze_to_silver
GROUP BY ROLLUP (bronze_to_silver.batch_date)
