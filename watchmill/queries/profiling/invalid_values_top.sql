-- uses: complete_rows
WITH malformed (field_name, bad_value) AS (
    SELECT 'Contract', contract FROM complete_rows
    WHERE NOT regexp_full_match(contract, '[A-Z]{2,6}[0-9]+')
    UNION ALL
    SELECT 'Mac', mac FROM complete_rows
    WHERE NOT regexp_full_match(mac, '[[:xdigit:]]{12}|([[:xdigit:]]{2}:){5}[[:xdigit:]]{2}')
)
SELECT field_name,
    row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, bad_value)::INT AS rank_no,
    bad_value, count(*) AS row_count
FROM malformed
GROUP BY field_name, bad_value
QUALIFY rank_no <= 10
