-- The silver rules, applied separately to the lake's events and to those of the landing files.
-- uses: flat_events, read_landing_json
WITH first_lines AS (
    SELECT *,
        coalesce(regexp_full_match(contract, '[A-Z]{2,5}[0-9]+'), false) AS contract_ok,
        coalesce(regexp_full_match(mac, '[[:xdigit:]]{12}|([[:xdigit:]]{2}:){5}[[:xdigit:]]{2}'), false)
            AS mac_ok,
        coalesce(trim(contract, ' '), '') = '' AS no_contract,
        coalesce(trim(mac, ' '), '') = '' AS no_mac,
        CASE WHEN mac_ok THEN upper(replace(mac, ':', '')) ELSE mac END AS device_mac
    FROM (
        SELECT 'lake' AS origin, * FROM flat_events
        UNION ALL
        SELECT 'landing', * FROM read_landing_json
    )
    QUALIFY row_number() OVER (PARTITION BY origin, file_date, _id ORDER BY line_no) = 1
), classed AS (
    SELECT *,
        count(DISTINCT device_mac) OVER (PARTITION BY origin, file_date, contract) AS devices,
        CASE WHEN NOT contract_ok OR devices > 10 THEN 'fraud_suspect'
            WHEN devices = 1 THEN 'normal'
            ELSE 'multi_device' END AS device_flag
    FROM first_lines
)
SELECT origin, _id AS event_id, contract AS contract_id, total_duration AS total_duration_seconds,
    app_name, strftime(file_date, '%Y%m%d') AS batch_date, file_date AS event_date,
    concat_ws(
        ', ',
        CASE WHEN _id IS NULL THEN 'Missing event_id' END,
        CASE WHEN no_contract THEN 'Missing contract_id' END,
        CASE WHEN no_mac THEN 'Missing device_mac' END,
        CASE WHEN coalesce(total_duration, 0) NOT BETWEEN 1 AND 86400
            THEN 'Invalid total_duration_seconds' END,
        CASE WHEN app_name = 'BHD' THEN 'Test app BHD' END,
        CASE WHEN NOT no_contract AND NOT contract_ok THEN 'Invalid contract_id format' END,
        CASE WHEN NOT no_mac AND NOT mac_ok THEN 'Invalid MAC format' END,
        CASE WHEN device_flag = 'fraud_suspect' THEN 'Too many devices' END
    ) AS fraud_reasons,
    device_mac, device_flag, fraud_reasons <> '' AS is_fraudulent
FROM classed
