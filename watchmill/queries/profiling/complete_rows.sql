-- uses: flat_events
SELECT trim(_index, ' ') AS _index, trim(_type, ' ') AS _type, _id, trim(contract, ' ') AS contract,
    trim(mac, ' ') AS mac, total_duration, trim(app_name, ' ') AS app_name, file_date
FROM flat_events
WHERE trim(_id, ' ') <> '' AND trim(contract, ' ') <> '' AND trim(mac, ' ') <> ''
    AND trim(app_name, ' ') <> '' AND total_duration IS NOT NULL
