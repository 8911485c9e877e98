-- uses: clean_events
SELECT DISTINCT md5(contract_id) AS contract_key, contract_id, 'Standard' AS customer_segment
FROM clean_events
