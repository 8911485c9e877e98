-- uses: clean_events
WITH heavy AS (
    SELECT device_mac, event_date, sum(seconds) AS day_seconds,
        count(*) FILTER (seconds = 86400) AS capped
    FROM clean_events
    GROUP BY ALL
    HAVING sum(seconds) >= 72000
), starts AS (
    SELECT device_mac, event_date AS start_date FROM heavy
    EXCEPT
    SELECT device_mac, event_date + 1 FROM heavy
)
SELECT heavy.device_mac, start_date, max(event_date) AS end_date, count(*)::INT AS day_count,
    sum(day_seconds)::BIGINT AS total_seconds, sum(capped)::BIGINT AS capped_sessions
FROM heavy ASOF JOIN starts ON heavy.device_mac = starts.device_mac AND event_date >= start_date
GROUP BY ALL
HAVING count(*) >= 3
