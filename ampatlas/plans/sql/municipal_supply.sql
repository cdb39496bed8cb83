SELECT municipality_code, municipality, district, count(DISTINCT station_id) AS stations,
       count(DISTINCT evse_id) AS evses, count(DISTINCT connector_uid) AS connectors,
       sum(max_electric_power) / 1000 AS total_kw, max(max_electric_power) / 1000 AS max_kw,
       count(*) FILTER (contains(upper(power_type), 'DC')) AS dc_rows,
       count(*) FILTER (max_electric_power >= 50000) AS fast_rows
FROM assign_territory JOIN asset_registry USING (asset_id)
GROUP BY ALL
