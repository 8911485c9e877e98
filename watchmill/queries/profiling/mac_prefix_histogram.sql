-- uses: complete_rows
SELECT row_number() OVER (ORDER BY count(*) DESC, left(mac, 6))::INT AS rank_no,
    left(mac, 6) AS prefix, count(*) AS row_count
FROM complete_rows
WHERE regexp_matches(mac, '^[[:xdigit:]]{6}')
GROUP BY left(mac, 6)
QUALIFY rank_no <= 100
