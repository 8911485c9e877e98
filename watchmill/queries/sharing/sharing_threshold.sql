-- uses: valid_contract_rows
WITH sizes (count_scope, size) AS (
    SELECT 'day', count(DISTINCT device_mac) FROM valid_contract_rows GROUP BY contract_id, event_date
    UNION ALL
    SELECT 'period', count(DISTINCT device_mac) FROM valid_contract_rows GROUP BY contract_id
), covering AS (
    SELECT *, cume_dist() OVER (PARTITION BY count_scope ORDER BY size) AS covered FROM sizes
), limits AS (
    SELECT count_scope, min(size) FILTER (covered >= 0.99) AS p99,
        min(size) FILTER (covered >= 0.999) AS p999
    FROM covering
    GROUP BY count_scope
)
SELECT count_scope, count(size) AS group_count, avg(size) AS mean_devices,
    avg(size) + 3 * stddev_samp(size) AS sigma_limit, p99, p999,
    count(*) FILTER (size > p99) AS above_p99, count(*) FILTER (size > p999) AS above_p999
FROM (VALUES ('day'), ('period')) AS scopes (count_scope)
LEFT JOIN sizes USING (count_scope)
LEFT JOIN limits USING (count_scope)
GROUP BY count_scope, p99, p999
