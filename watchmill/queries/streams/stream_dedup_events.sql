-- uses: flat_events
SELECT _id AS event_id, file_date, contract, mac, total_duration, app_name,
    count(*) OVER (PARTITION BY _id) AS copies
FROM flat_events
WHERE _id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY file_date, line_no) = 1
