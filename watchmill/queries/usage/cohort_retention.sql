-- uses: clean_events
WITH activity AS (
    SELECT DISTINCT contract_id, date_trunc('week', event_date)::DATE AS week FROM clean_events
), cohorts AS (
    SELECT contract_id, min(week) AS cohort_week,
        unnest(generate_series(0, (max(max(week)) OVER () - min(week)) // 7))::INT AS week_offset
    FROM activity
    GROUP BY contract_id
)
SELECT cohort_week, week_offset, count(*) AS cohort_size, count(week) AS active_contracts,
    count(week) / count(*) AS retention
FROM cohorts
LEFT JOIN activity
    ON activity.contract_id = cohorts.contract_id AND week = cohort_week + 7 * week_offset
GROUP BY cohort_week, week_offset
