-- uses: raw_devices
SELECT oui_hex, count(*) AS row_count, count(DISTINCT device) AS device_count
FROM raw_devices
WHERE oui_hex NOT IN (SELECT assignment FROM oui_registry)
GROUP BY oui_hex
