-- uses: bronze_to_silver
SELECT batch_date, reason, count(*) AS row_count,
    count(*) FILTER (reason = fraud_reasons) AS sole_reason_rows,
    100 * count(*) / any_value(batch_rows) AS pct_of_batch
FROM (SELECT *, count(*) OVER (PARTITION BY batch_date) AS batch_rows FROM bronze_to_silver),
    unnest(string_split(fraud_reasons, ', ')) AS reasons (reason)
WHERE is_fraudulent
GROUP BY batch_date, reason
