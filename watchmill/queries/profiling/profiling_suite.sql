-- uses: complete_rows
WITH raw AS (
    SELECT count(*) AS total_rows, count(DISTINCT file_date) AS days,
        count(*) - count(DISTINCT [_id]) AS surplus_ids
    FROM bronze_events
), kept AS (
    SELECT count(*) AS kept_rows, count(DISTINCT contract) AS contracts, count(DISTINCT mac) AS macs,
        count(*) FILTER (regexp_full_match(contract, '[A-Z]{2,4}[0-9]+')) AS valid_contract_rows,
        count(*) FILTER (
            regexp_full_match(mac, '[[:xdigit:]]{12}|([[:xdigit:]]{2}:){5}[[:xdigit:]]{2}')
        ) AS valid_mac_rows,
        count(*) FILTER (total_duration BETWEEN 1 AND 86400) AS valid_duration_rows,
        count(DISTINCT contract) FILTER (its_macs > 1) AS multi_mac_contracts,
        count(DISTINCT mac) FILTER (its_contracts > 1) AS multi_contract_macs,
        count(*) FILTER (lower(_type) <> lower(app_name)) AS type_mismatch_rows,
        coalesce(contracts / nullif(kept_rows, 0), 0) AS diversity_ratio,
        diversity_ratio > 0.95 AS contract_near_unique
    FROM (
        SELECT *, count(DISTINCT mac) OVER (PARTITION BY contract) AS its_macs,
            count(DISTINCT contract) OVER (PARTITION BY mac) AS its_contracts
        FROM complete_rows
    )
), figures AS (
    SELECT columns(*)::DOUBLE, (total_rows - kept_rows)::DOUBLE AS removed_rows FROM raw, kept
)
UNPIVOT figures ON columns(*) INTO NAME metric VALUE metric_value
