-- uses: complete_rows
WITH fields (field_name, total_rows, valid_rows, non_ascii_rows) AS (
    SELECT 'Contract', count(*), count(*) FILTER (regexp_full_match(contract, '[A-Z]{2,4}[0-9]+')),
        count(*) FILTER (regexp_matches(contract, '[^[:ascii:]]'))
    FROM complete_rows
    UNION ALL
    SELECT 'Mac', count(*),
        count(*) FILTER (
            regexp_full_match(mac, '[[:xdigit:]]{12}|([[:xdigit:]]{2}:){5}[[:xdigit:]]{2}')
        ),
        count(*) FILTER (regexp_matches(mac, '[^[:ascii:]]'))
    FROM complete_rows
    UNION ALL
    SELECT 'AppName', count(*), NULL, count(*) FILTER (regexp_matches(app_name, '[^[:ascii:]]'))
    FROM complete_rows
)
SELECT field_name, total_rows, valid_rows, total_rows - valid_rows AS invalid_rows, non_ascii_rows
FROM fields
