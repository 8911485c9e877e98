SELECT _index, _type, _id, _source.Contract AS contract, _source.Mac AS mac,
    _source.TotalDuration AS total_duration, _source.AppName AS app_name, file_date, line_no
FROM bronze_events
