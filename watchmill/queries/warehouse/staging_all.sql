-- uses: bronze_to_silver
SELECT event_id, contract_id, device_mac, app_name, total_duration_seconds, batch_date,
    round(total_duration_seconds / 60, 2) AS total_duration_minutes,
    strftime(event_date, '%Y') AS view_year,
    strftime(event_date, '%m') AS view_month,
    strftime(event_date, '%d') AS view_day,
    is_fraudulent, fraud_reasons
FROM bronze_to_silver
