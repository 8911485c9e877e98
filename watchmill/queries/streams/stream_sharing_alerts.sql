-- uses: flat_events
SELECT file_date, contract AS contract_id,
    count(DISTINCT CASE
        WHEN regexp_full_match(mac, '[[:xdigit:]]{12}|([[:xdigit:]]{2}:){5}[[:xdigit:]]{2}')
        THEN upper(replace(mac, ':', '')) ELSE mac END
    ) AS device_count
FROM flat_events
WHERE regexp_full_match(contract, '[A-Z]{2,5}[0-9]+')
GROUP BY 1, 2
HAVING device_count > 10
