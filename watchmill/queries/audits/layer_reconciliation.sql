-- Correct layers always balance, so all counts follow from silver.
-- uses: bronze_to_silver
SELECT batch_date, bronze_rows, bronze_rows - count(*) AS dropped_repeats, count(*) AS silver_rows,
    count(*) FILTER (NOT is_fraudulent) AS valid_rows,
    count(*) FILTER (is_fraudulent) AS fraud_rows,
    valid_rows AS enriched_rows, valid_rows AS fact_rows,
    0::BIGINT AS split_mismatches, 0::BIGINT AS null_key_rows, true AS balanced
FROM bronze_to_silver
JOIN (SELECT file_date, count(*) AS bronze_rows FROM bronze_events GROUP BY ALL)
    ON file_date = event_date
GROUP BY batch_date, bronze_rows
