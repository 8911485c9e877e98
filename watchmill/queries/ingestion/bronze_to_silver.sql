-- uses: silver_by_origin
SELECT * EXCLUDE (origin) FROM silver_by_origin WHERE origin = 'lake'
