-- Only the tests that data can fail are spelled out; the others hold by construction.
-- uses: warehouse_build, landing_silver
WITH arrived AS (
    SELECT * FROM landing_silver WHERE batch_date = '20220427'
), history AS (
    SELECT * FROM bronze_to_silver ANTI JOIN arrived USING (batch_date)
    UNION ALL
    SELECT * FROM arrived
), valid AS (
    SELECT * FROM history WHERE NOT is_fraudulent
), batch AS (
    SELECT * FROM valid WHERE batch_date = '20220427'
), fact AS (
    SELECT * FROM bronze_to_silver ANTI JOIN batch USING (event_id) WHERE NOT is_fraudulent
    UNION ALL
    SELECT * FROM batch
), afterwards (model_name, rows_after, failed_tests) AS (
    SELECT unnest(['viewing_history', 'staging_all']), count(*), 0 FROM history
    UNION ALL SELECT 'staging_fraud', count(*), 0 FROM history WHERE is_fraudulent
    UNION ALL SELECT 'staging_valid', count(*),
        (count(DISTINCT event_id) < count(*))::INT + (count(app_name) < count(*))::INT
        + (count(*) FILTER (
            app_name NOT IN ('CHANNEL', 'VOD', 'CHILD', 'KPLUS', 'RELAX', 'SPORT', 'FIMS', 'APP')
        ) > 0)::INT
    FROM valid
    UNION ALL SELECT unnest(['enriched_views', 'dim_app', 'dim_contract', 'dim_device', 'dim_date']),
        unnest([
            count(*), count(DISTINCT app_name), count(DISTINCT contract_id),
            count(DISTINCT device_mac), 30
        ]), 0
    FROM valid
    UNION ALL SELECT 'one_big_table', count(*), 0 FROM fact
    UNION ALL SELECT 'fact_views', count(*),
        (count(DISTINCT event_id) < count(*))::INT
        + EXISTS (FROM fact ANTI JOIN valid USING (app_name))::INT
        + EXISTS (FROM fact ANTI JOIN valid USING (contract_id))::INT
        + EXISTS (FROM fact ANTI JOIN valid USING (device_mac))::INT
        + EXISTS (FROM fact WHERE batch_date NOT LIKE '202204%')::INT
    FROM fact
)
SELECT model_name, coalesce(row_count, (SELECT count(*) FROM bronze_to_silver)) AS rows_before,
    rows_after, failed_tests::BIGINT AS failed_tests
FROM afterwards LEFT JOIN warehouse_build USING (model_name)
