-- uses: daily_mart_refresh, fact_views_merge
WITH counted AS (
    SELECT date_key, app_key, count(*) AS n FROM fact_views_merge GROUP BY ALL
)
SELECT batch_date, app_name,
    CASE WHEN app_name IS NOT NULL THEN coalesce(segment, 'Uncategorized') END AS app_category,
    CASE WHEN NOT refreshed THEN 'kept'
        WHEN batch_date IN (SELECT batch_date FROM bronze_to_silver) THEN 'replaced'
        ELSE 'new' END AS load_type,
    total_sessions, unique_contracts, total_seconds, coalesce(n, 0) AS fact_rows,
    CASE WHEN batch_date LIKE '202204%' THEN fact_rows ELSE 0 END AS wide_rows
FROM daily_mart_refresh
LEFT JOIN app_segments ON apps = app_name
LEFT JOIN counted ON date_key = batch_date::INT
    AND app_key = md5(coalesce(app_name, '_dbt_utils_surrogate_key_null_'))
