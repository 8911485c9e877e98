-- uses: complete_rows
WITH prefixes AS (
    SELECT n::INT AS prefix_length,
        CASE WHEN length(contract) >= n AND regexp_full_match(left(contract, n), '[A-Z]+')
            THEN left(contract, n) ELSE '' END AS prefix
    FROM complete_rows, generate_series(2, 6) AS lengths (n)
)
SELECT prefix_length,
    row_number() OVER (PARTITION BY prefix_length ORDER BY count(*) DESC, prefix)::INT AS rank_no,
    prefix, count(*) AS row_count
FROM prefixes
GROUP BY prefix_length, prefix
QUALIFY rank_no <= 100
