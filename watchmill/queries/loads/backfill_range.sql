-- uses: reload_viewing_history
WITH days AS (
    SELECT strftime(day, '%Y%m%d') AS batch_date
    FROM generate_series(DATE '2022-04-01', DATE '2022-04-30', INTERVAL 1 DAY) AS days (day)
), loaded AS (
    SELECT *,
        NOT is_fraudulent
        AND batch_date = max(batch_date) OVER (PARTITION BY event_id, is_fraudulent) AS in_fact
    FROM reload_viewing_history SEMI JOIN days USING (batch_date)
)
SELECT batch_date,
    CASE WHEN batch_date IN (SELECT batch_date FROM landing_silver) THEN 'landing'
        WHEN batch_date IN (SELECT batch_date FROM bronze_to_silver) THEN 'bronze'
        ELSE 'skipped' END AS input_source,
    count(is_fraudulent) AS silver_rows,
    count(*) FILTER (NOT is_fraudulent) AS clean_rows,
    count(*) FILTER (in_fact) AS fact_rows,
    coalesce(sum(total_duration_seconds) FILTER (in_fact), 0)::BIGINT AS fact_seconds
FROM days LEFT JOIN loaded USING (batch_date)
GROUP BY batch_date
