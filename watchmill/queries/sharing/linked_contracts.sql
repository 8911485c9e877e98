-- Every ordered pair of contracts with a device in common, each contract with itself included.
-- uses: device_links
SELECT x.contract_id AS a, y.contract_id AS b, count(*) AS shared_devices
FROM device_links AS x JOIN device_links AS y USING (device_mac)
GROUP BY ALL
