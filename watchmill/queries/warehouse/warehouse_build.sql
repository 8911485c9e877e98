-- uses: staging_fraud, one_big_table
SELECT 'staging_all' AS model_name, 'staging' AS layer, 'view' AS materialization,
    count(*) AS row_count, NULL::BIGINT AS total_seconds FROM staging_all
UNION ALL SELECT 'staging_valid', 'staging', 'view', count(*),
    coalesce(sum(total_duration_seconds), 0)::BIGINT FROM staging_valid
UNION ALL SELECT 'staging_fraud', 'staging', 'view', count(*), NULL FROM staging_fraud
UNION ALL SELECT 'enriched_views', 'intermediate', 'table', count(*),
    coalesce(sum(total_duration_seconds), 0)::BIGINT FROM enriched_views
UNION ALL SELECT 'dim_app', 'mart', 'table', count(*), NULL FROM dim_app
UNION ALL SELECT 'dim_contract', 'mart', 'table', count(*), NULL FROM dim_contract
UNION ALL SELECT 'dim_device', 'mart', 'table', count(*), NULL FROM dim_device
UNION ALL SELECT 'dim_date', 'mart', 'table', count(*), NULL FROM dim_date
UNION ALL SELECT 'fact_views', 'mart', 'incremental', count(*),
    coalesce(sum(duration_seconds), 0)::BIGINT FROM fact_views
UNION ALL SELECT 'one_big_table', 'mart', 'table', count(*),
    coalesce(sum(duration_seconds), 0)::BIGINT FROM one_big_table
