-- uses: linked_contracts
SELECT pair.a AS contract_a, pair.b AS contract_b, pair.shared_devices,
    pair.shared_devices / (x.shared_devices + y.shared_devices - pair.shared_devices) AS jaccard
FROM linked_contracts AS pair
JOIN linked_contracts AS x ON x.a = pair.a AND x.b = pair.a
JOIN linked_contracts AS y ON y.a = pair.b AND y.b = pair.b
WHERE pair.a < pair.b AND pair.shared_devices >= 2 AND jaccard >= 0.5
