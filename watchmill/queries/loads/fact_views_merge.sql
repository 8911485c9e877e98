-- uses: facts_by_origin, fact_views
WITH batches AS (
    SELECT * EXCLUDE (origin) FROM facts_by_origin WHERE origin = 'landing'
)
SELECT * FROM fact_views ANTI JOIN batches USING (fact_view_key)
UNION ALL
SELECT * FROM batches QUALIFY date_key = max(date_key) OVER (PARTITION BY fact_view_key)
