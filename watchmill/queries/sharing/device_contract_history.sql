-- uses: device_links
SELECT device_mac, contract_id, (row_number() OVER in_order)::INT AS sequence_no,
    first_date, last_date, active_days, lag(contract_id) OVER in_order AS previous_contract,
    CASE WHEN sequence_no = 1 THEN 'first'
        WHEN first_date > max(last_date) OVER (
            in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) THEN 'handover'
        ELSE 'parallel' END AS relation,
    contract_id IN (
        SELECT contract_id FROM valid_contract_rows WHERE device_flag = 'fraud_suspect'
    ) AS contract_is_suspect
FROM device_links
WINDOW in_order AS (PARTITION BY device_mac ORDER BY first_date, contract_id)
QUALIFY count(*) OVER (PARTITION BY device_mac) > 1
