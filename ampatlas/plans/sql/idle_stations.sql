SELECT station_id, municipality_code, municipality, district, evses, connectors, max_kw, total_kw, has_dc, has_fast
FROM station_use WHERE NOT used
