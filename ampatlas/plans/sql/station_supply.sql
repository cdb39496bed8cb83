WITH gaps AS (
    SELECT station_id, asset_id, x, y,
           sqrt((x - avg(x) OVER station) ^ 2 + (y - avg(y) OVER station) ^ 2) AS gap
    FROM mainland_assets WHERE x IS NOT NULL
    WINDOW station AS (PARTITION BY station_id)
), points AS (
    SELECT station_id, arg_min(x, asset_id) AS x, arg_min(y, asset_id) AS y
    FROM (FROM gaps QUALIFY gap <= min(gap) OVER (PARTITION BY station_id) + 1e-6)
    GROUP BY station_id
), totals AS (
    SELECT station_id, max(municipality_code) AS municipality_code,
           arg_max_null(municipality, a.municipality_code) AS municipality,
           arg_max_null(district, a.municipality_code) AS district,
           count(DISTINCT evse_uid) AS evses, count(DISTINCT connector_uid) AS connectors,
           max(max_electric_power) / 1000 AS max_kw, sum(max_electric_power) / 1000 AS total_kw,
           avg(max_electric_power) / 1000 AS mean_kw,
           count(*) FILTER (contains(upper(power_type), 'DC')) AS dc_rows,
           count(*) FILTER (max_electric_power >= 50000) AS fast_rows,
           (dc_rows > 0)::INTEGER AS has_dc, (fast_rows > 0)::INTEGER AS has_fast
    FROM mainland_assets a GROUP BY station_id
)
SELECT * FROM totals JOIN points USING (station_id)
