-- uses: enriched_views
SELECT DISTINCT md5(device_mac) AS device_key, device_mac, mac_oui AS oui_prefix,
    device_manufacturer AS manufacturer, device_country AS country_code, 'SmartTV' AS device_type
FROM enriched_views
