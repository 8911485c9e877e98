-- uses: linked_contracts, suspect_contracts
WITH RECURSIVE reached (contract_id, hops, nearest_suspect) USING KEY (contract_id) AS (
    SELECT contract_id, 0, contract_id FROM suspect_contracts
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_suspect)
    FROM reached JOIN linked_contracts ON a = contract_id
    WHERE b NOT IN (SELECT contract_id FROM recurring.reached)
    GROUP BY b
)
SELECT * FROM reached
