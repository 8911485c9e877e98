-- uses: complete_rows
SELECT row_number() OVER (ORDER BY count(DISTINCT mac) DESC, contract)::INT AS rank_no,
    contract, count(DISTINCT mac) AS mac_count
FROM complete_rows
GROUP BY contract
QUALIFY rank_no <= 5
