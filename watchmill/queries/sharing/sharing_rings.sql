-- uses: linked_contracts
WITH RECURSIVE reachable (contract_id, other) AS (
    SELECT a, b FROM linked_contracts
    UNION
    SELECT contract_id, b FROM reachable JOIN linked_contracts ON a = other
)
SELECT reachable.contract_id, min(other) AS ring_id, count(DISTINCT other) AS ring_contracts,
    count(DISTINCT device_mac) AS ring_devices
FROM reachable JOIN device_links ON device_links.contract_id = other
GROUP BY reachable.contract_id
