-- uses: landing_silver
SELECT * FROM landing_silver
