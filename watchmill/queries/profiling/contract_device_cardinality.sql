-- uses: complete_rows
SELECT 'macs_per_contract' AS direction, count(*) AS key_count, min(n) AS min_count,
    max(n) AS max_count, avg(n) AS avg_count, count(*) FILTER (n > 1) AS keys_with_several
FROM (SELECT count(DISTINCT mac) AS n FROM complete_rows GROUP BY contract)
UNION ALL
SELECT 'contracts_per_mac', count(*), min(n), max(n), avg(n), count(*) FILTER (n > 1)
FROM (SELECT count(DISTINCT contract) AS n FROM complete_rows GROUP BY mac)
