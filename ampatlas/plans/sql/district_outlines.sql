WITH edges AS (
    SELECT distrito AS district, list_sort([unnest(ring[:-2]), unnest(ring[2:])]) AS ends
    FROM clean_boundaries JOIN municipalities ON dtmn = municipality_code
    WHERE distrito IS NOT NULL AND trim(nuts_1, ' ') = 'Continente'
)
SELECT district, ends[1].x AS x1, ends[1].y AS y1, ends[2].x AS x2, ends[2].y AS y2
FROM edges GROUP BY ALL HAVING count(*) % 2 = 1
