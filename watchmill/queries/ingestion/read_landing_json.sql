-- uses: upload_lines
SELECT object ->> '$._index' AS _index,
    object ->> '$._type' AS _type,
    object ->> '$._id' AS _id,
    object ->> '$._source.Contract' AS contract,
    object ->> '$._source.Mac' AS mac,
    try_cast(
        regexp_extract(object ->> '$._source.TotalDuration', '^(-?[0-9]+)(\.[0-9]+)?$', 1) AS BIGINT
    ) AS total_duration,
    object ->> '$._source.AppName' AS app_name,
    file_date,
    line_no
FROM upload_lines
WHERE is_latest AND file_date IS NOT NULL AND object IS NOT NULL
