-- uses: enriched_views
SELECT DISTINCT md5(app_name) AS app_key, app_name, app_segment AS app_category
FROM enriched_views
WHERE app_name IS NOT NULL
