-- The normalised address of every raw row that has a valid one.
SELECT upper(replace(_source.Mac, ':', '')) AS device, left(device, 6) AS oui_hex
FROM bronze_events
WHERE regexp_full_match(_source.Mac, '[[:xdigit:]]{12}|([[:xdigit:]]{2}:){5}[[:xdigit:]]{2}')
