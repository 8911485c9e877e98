-- uses: clean_events
WITH days AS (
    SELECT event_date AS day, count(DISTINCT device_mac) AS devices FROM clean_events GROUP BY ALL
), activity AS (
    SELECT DISTINCT contract_id, event_date FROM clean_events
)
SELECT day AS event_date, count(*) FILTER (activity.event_date = day) AS active_contracts,
    devices AS active_devices,
    count(DISTINCT contract_id) FILTER (activity.event_date > day - 7) AS active_contracts_7d,
    count(DISTINCT contract_id) - count(DISTINCT contract_id) FILTER (activity.event_date < day)
        AS new_contracts,
    count(DISTINCT contract_id) AS contracts_to_date
FROM days JOIN activity ON activity.event_date <= day
GROUP BY day, devices
