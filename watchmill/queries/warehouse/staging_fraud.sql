-- uses: staging_all
SELECT * FROM staging_all WHERE is_fraudulent
