SELECT row_number() OVER (ORDER BY count(*) DESC, _id NULLS FIRST)::INT AS rank_no,
    _id AS event_id, count(*) AS row_count
FROM bronze_events
GROUP BY _id
HAVING count(*) > 1
QUALIFY rank_no <= 10
