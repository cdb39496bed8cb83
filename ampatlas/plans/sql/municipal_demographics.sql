SELECT dtmn AS municipality_code, municipio AS municipality, distrito AS district, area_ha / 100 AS area_km2,
       hab_total_hm AS population, hab_total_h AS men, hab_total_m AS women,
       population / nullif(area_ha, 0) AS people_per_ha, population / nullif(area_km2, 0) AS people_per_km2,
       hab_total_hm_15_24 / nullif(population, 0) AS share_15_24,
       hab_total_hm_25_64 / nullif(population, 0) AS share_25_64,
       hab_total_hm_mais_64 / nullif(population, 0) AS share_65_plus
FROM municipalities
LEFT JOIN (FROM census_places QUALIFY census_id = min(census_id) OVER (PARTITION BY dtmn)) USING (dtmn)
WHERE trim(nuts_1, ' ') = 'Continente'
