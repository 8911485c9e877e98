SELECT count(*) AS total_rows, count(*) - count(_id) AS null_ids,
    min(length(_id))::INT AS min_length, max(length(_id))::INT AS max_length,
    count(DISTINCT length(_id)) AS distinct_lengths,
    count(*) FILTER (NOT regexp_full_match(_id, '[A-Za-z0-9_-]+')) AS invalid_ids,
    count(*) - count(DISTINCT [_id]) AS surplus_rows
FROM bronze_events
