SELECT label_1 AS land_cover,
       CASE label_1
           WHEN 'Territórios artificializados' THEN 'Artificial surfaces'
           WHEN 'Agricultura' THEN 'Agricultural areas'
           WHEN 'Florestas' THEN 'Forests'
           WHEN 'Matos' THEN 'Shrubland'
           WHEN 'Pastagens' THEN 'Pastures'
           WHEN 'Massas de água superficiais' THEN 'Surface water bodies'
           WHEN 'Superfícies agroflorestais (SAF)' THEN 'Agroforestry areas (SAF)'
           WHEN 'Zonas húmidas' THEN 'Wetlands'
           WHEN 'Espaços descobertos ou com pouca vegetação' THEN 'Open spaces with little or no vegetation'
           ELSE label_1
       END AS english_label,
       count(*) AS stations, 100 * stations / sum(stations) OVER () AS station_pct
FROM analysed_stations JOIN station_land_cover USING (station_id) GROUP BY label_1
