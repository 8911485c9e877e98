WITH tidy AS (
    SELECT assignment AS oui_hex,
        nullif(trim(regexp_replace(organization_name, '[\t-\r\x{85}\pZ]+', ' ', 'g')), '')
            AS manufacturer,
        nullif(trim(regexp_replace(organization_address, '[\t-\r\x{85}\pZ]+', ' ', 'g')), '')
            AS address_raw
    FROM oui_registry
)
SELECT oui_hex, manufacturer,
    nullif(regexp_extract(address_raw, '(?:^|[^\pL\pN_])([A-Z]{2})(?: [\pL\pN_-]+)?$', 1), '')
        AS country_code,
    address_raw
FROM tidy
QUALIFY row_number() OVER (
    PARTITION BY oui_hex ORDER BY manufacturer NULLS LAST, address_raw NULLS LAST
) = 1
