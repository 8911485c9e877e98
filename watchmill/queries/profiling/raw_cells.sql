-- Every value of the raw logs as text.
-- uses: flat_events
SELECT file_date,
    unnest(['_index', '_type', '_id', 'Contract', 'Mac', 'TotalDuration', 'AppName', 'file_date'])
        AS column_name,
    unnest([_index, _type, _id, contract, mac, total_duration::VARCHAR, app_name, file_date::VARCHAR])
        AS value
FROM flat_events
