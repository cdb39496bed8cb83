-- The length of each road in the district. Where two stretches overlap, only the first counts.
WITH stretches AS (
    SELECT road_id, segment_m, t1,
           greatest(t0, max(t1) OVER (PARTITION BY road_id, line_no, segment_no ORDER BY t0, t1, dtmn
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS new_from
    FROM road_pieces JOIN municipalities USING (dtmn) WHERE lower(distrito) = 'coimbra'
)
SELECT road_id, road_number, categoria AS category,
       coalesce(categoria IN ('Auto-estrada', 'Autoestrada', 'Itinerário Principal', 'Itinerário Complementar',
                              'Estrada Nacional', 'Estrada Regional'), false) AS is_main,
       sum(greatest(t1 - new_from, 0) * segment_m) AS length_m
FROM stretches JOIN roads USING (road_id)
GROUP BY ALL HAVING length_m > 1e-6
