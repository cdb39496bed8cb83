SELECT station_id, municipality_code, municipality, district, x, y, sessions, evses, connectors, energy_kwh,
       sessions_per_month, kwh_per_month, total_kw, max_kw, has_dc, has_fast,
       sessions / nullif(evses, 0) AS sessions_per_evse, sessions / nullif(connectors, 0) AS sessions_per_connector,
       energy_kwh / nullif(total_kw, 0) AS kwh_per_kw,
       active_connectors / nullif(connectors, 0) AS active_connector_rate,
       active_evses / nullif(evses, 0) AS active_evse_rate,
       ['Baixa', 'Média', 'Alta', 'Muito Alta'][
           1 + len([cut FOR cut IN [50, 200, 500] IF sessions_per_month >= cut])] AS pressure_class,
       evses > 0 AND connectors > 0 AND kwh_per_kw IS NOT NULL AS analysed
FROM station_demand JOIN station_supply USING (station_id)
