-- uses: bronze_to_silver, landing_silver
WITH paired AS (
    SELECT coalesce(o.batch_date, n.batch_date) AS batch_date,
        coalesce(o.event_id, n.event_id) AS event_id,
        CASE WHEN o.batch_date IS NULL THEN 'added'
            WHEN n.batch_date IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
        CASE WHEN change_type = 'changed' THEN concat_ws(
            ',',
            CASE WHEN o.contract_id IS DISTINCT FROM n.contract_id THEN 'contract_id' END,
            CASE WHEN o.total_duration_seconds IS DISTINCT FROM n.total_duration_seconds
                THEN 'total_duration_seconds' END,
            CASE WHEN o.app_name IS DISTINCT FROM n.app_name THEN 'app_name' END,
            CASE WHEN o.fraud_reasons <> n.fraud_reasons THEN 'fraud_reasons' END,
            CASE WHEN o.device_mac IS DISTINCT FROM n.device_mac THEN 'device_mac' END,
            CASE WHEN o.device_flag <> n.device_flag THEN 'device_flag' END
        ) END AS changed_columns,
        o.total_duration_seconds AS old_seconds, n.total_duration_seconds AS new_seconds
    FROM (FROM bronze_to_silver SEMI JOIN landing_silver USING (batch_date)) AS o
    FULL JOIN (FROM landing_silver SEMI JOIN bronze_to_silver USING (batch_date)) AS n
        ON o.batch_date = n.batch_date AND o.event_id IS NOT DISTINCT FROM n.event_id
)
SELECT * FROM paired WHERE changed_columns IS DISTINCT FROM ''
