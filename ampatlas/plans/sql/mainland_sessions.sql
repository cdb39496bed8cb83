-- Valid sessions of mainland stations, and whether their energy is plausible.
SELECT r.*, municipality_code, district, evses, total_cost_excl_vat AS cost,
       coalesce(nullif(regexp_extract(connector_id, '(?s)^(.*-)[^-]+$', 1), '')[:-2], connector_id) AS evse_estimated,
       CASE WHEN token_uid <> 'NULL' THEN token_uid END AS user_id,
       (epoch_us(end_time) - epoch_us(start_time)) / 6e7 AS elapsed_minutes,
       max_kw IS NULL OR 200 * energy_kwh <= round(max_kw * 1000)::INTEGER * duration AS plausible
FROM final_records r JOIN station_supply USING (station_id)
WHERE valid_session = 1
