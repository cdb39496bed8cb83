SELECT attribute, category, count(*) AS connectors,
       100 * count(*) / (SELECT count(*) FROM connector_map_layer) AS connector_pct
FROM connector_map_layer
UNPIVOT INCLUDE NULLS (category FOR attribute IN (power_type, connector_standard, connector_format))
GROUP BY attribute, category
