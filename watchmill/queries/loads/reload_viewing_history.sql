-- uses: bronze_to_silver, landing_silver
SELECT * FROM bronze_to_silver WHERE batch_date NOT IN (SELECT batch_date FROM landing_silver)
UNION ALL
SELECT * FROM landing_silver
