-- uses: fact_views, dim_date, dim_device, dim_app, dim_contract
WITH results (model_name, column_name, test_name, failures) AS (
    SELECT 'viewing_history', 'event_id', 'unique', count(*)
    FROM (SELECT 1 FROM bronze_to_silver GROUP BY event_id HAVING count(event_id) > 1)
    UNION ALL SELECT 'staging_valid', 'event_id', 'unique', count(*)
    FROM (SELECT 1 FROM staging_valid GROUP BY event_id HAVING count(event_id) > 1)
    UNION ALL SELECT 'staging_valid', unnest(['event_id', 'total_duration_seconds', 'app_name']),
        'not_null',
        count(*) - unnest([count(event_id), count(total_duration_seconds), count(app_name)])
    FROM staging_valid
    UNION ALL SELECT 'staging_valid', 'total_duration_seconds', 'accepted_range', count(*)
    FROM staging_valid WHERE total_duration_seconds NOT BETWEEN 0 AND 86400
    UNION ALL SELECT 'staging_valid', 'app_name', 'accepted_values', count(DISTINCT app_name)
    FROM staging_valid
    WHERE app_name NOT IN ('CHANNEL', 'VOD', 'CHILD', 'KPLUS', 'RELAX', 'SPORT', 'FIMS', 'APP')
    UNION ALL SELECT 'fact_views', 'fact_view_key', 'unique', count(*)
    FROM (SELECT 1 FROM fact_views GROUP BY fact_view_key HAVING count(fact_view_key) > 1)
    UNION ALL SELECT 'fact_views',
        unnest(['fact_view_key', 'app_key', 'contract_key', 'device_key', 'date_key']), 'not_null',
        count(*) - unnest([
            count(fact_view_key), count(app_key), count(contract_key), count(device_key),
            count(date_key)
        ])
    FROM fact_views
    UNION ALL SELECT 'fact_views', 'app_key', 'relationships', count(app_key)
    FROM fact_views ANTI JOIN dim_app USING (app_key)
    UNION ALL SELECT 'fact_views', 'contract_key', 'relationships', count(contract_key)
    FROM fact_views ANTI JOIN dim_contract USING (contract_key)
    UNION ALL SELECT 'fact_views', 'device_key', 'relationships', count(device_key)
    FROM fact_views ANTI JOIN dim_device USING (device_key)
    UNION ALL SELECT 'fact_views', 'date_key', 'relationships', count(date_key)
    FROM fact_views ANTI JOIN dim_date USING (date_key)
    UNION ALL SELECT 'dim_' || name, name || '_key', unnest(['unique', 'not_null']),
        unnest([count(key) FILTER (copies > 1), coalesce(sum(copies) FILTER (key IS NULL), 0)])
    FROM (VALUES ('app'), ('contract'), ('device'), ('date')) AS dimensions (name)
    LEFT JOIN (
        SELECT 'app' AS name, app_key AS key, count(*) AS copies FROM dim_app GROUP BY 2
        UNION ALL SELECT 'contract', contract_key, count(*) FROM dim_contract GROUP BY 2
        UNION ALL SELECT 'device', device_key, count(*) FROM dim_device GROUP BY 2
        UNION ALL SELECT 'date', date_key::VARCHAR, count(*) FROM dim_date GROUP BY 2
    ) USING (name)
    GROUP BY name
)
SELECT model_name, column_name, test_name,
    CASE model_name WHEN 'viewing_history' THEN 'warn' ELSE 'error' END AS severity,
    failures::BIGINT AS failures,
    CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM results
