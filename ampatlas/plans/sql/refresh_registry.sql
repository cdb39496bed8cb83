WITH assets AS (
    SELECT id_charging_station AS station_id, '' AS file_name, connector_uid, max_electric_power FROM asset_registry
    UNION ALL SELECT station_id, file_name, connector_uid, max_electric_power FROM load_registry_workbooks
), latest AS (
    SELECT *, min(file_name) OVER station = '' AS known FROM assets WHERE station_id IS NOT NULL
    WINDOW station AS (PARTITION BY station_id)
    QUALIFY file_name = max(file_name) OVER station
)
SELECT station_id, CASE WHEN l.file_name = '' THEN 'kept' WHEN known THEN 'replaced' ELSE 'inserted' END AS outcome,
       nullif(l.file_name, '') AS file_name, count(*) AS asset_rows, count(DISTINCT connector_uid) AS connectors,
       sum(max_electric_power)::BIGINT AS total_watts
FROM latest l GROUP BY station_id, l.file_name, known
