-- uses: clean_events
WITH audiences AS (
    SELECT app_name, contract_id, count(*) OVER (PARTITION BY app_name) AS size
    FROM clean_events
    GROUP BY app_name, contract_id
)
SELECT a.app_name AS app_a, b.app_name AS app_b, a.size AS contracts_a, b.size AS contracts_b,
    count(*) AS shared_contracts, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences AS a JOIN audiences AS b ON a.contract_id = b.contract_id AND a.app_name < b.app_name
GROUP BY 1, 2, 3, 4
