-- The clean sessions with their calendar fields.
SELECT *, start_time::DATE AS start_date, year(start_time)::INTEGER AS start_year,
       hour(start_time)::INTEGER AS start_hour, dayofweek(start_time)::INTEGER AS day_of_week,
       (isodow(start_time) > 5)::INTEGER AS weekend, ['weekday', 'weekend'][weekend + 1] AS week_part,
       (start_hour >= 7 AND start_hour < 22)::INTEGER AS daytime,
       CASE WHEN start_hour < 7 THEN 'madrugada' WHEN start_hour < 9 THEN 'manha_cedo'
            WHEN start_hour < 18 THEN 'laboral' WHEN start_hour < 22 THEN 'noite' ELSE 'noite_tardia'
       END AS day_period,
       (day_period = 'laboral' AND weekend = 0)::INTEGER AS working_hours,
       ['inverno', 'primavera', 'verao', 'outono'][month(start_time) % 12 // 3 + 1] AS season,
       start_time >= TIMESTAMP '2023-02-01' AND start_time < TIMESTAMP '2025-01-01' AS in_window
FROM mainland_sessions WHERE plausible
