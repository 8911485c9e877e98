-- uses: bronze_to_silver
SELECT *, total_duration_seconds AS seconds FROM bronze_to_silver WHERE NOT is_fraudulent
