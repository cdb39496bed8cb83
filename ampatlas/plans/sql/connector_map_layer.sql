SELECT connector_uid, station_id, district, power_type, connector_standard, connector_format, x, y
FROM mainland_assets WHERE connector_uid IS NOT NULL
QUALIFY asset_id = min(asset_id) OVER (PARTITION BY connector_uid)
