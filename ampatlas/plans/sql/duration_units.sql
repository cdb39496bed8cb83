SELECT party_id, count(*) AS sessions,
       count(*) FILTER (abs(duration * 60 - elapsed_minutes) <= 0.1 * elapsed_minutes) AS in_hours,
       count(*) FILTER (abs(duration - elapsed_minutes) <= 0.1 * elapsed_minutes) AS in_minutes,
       sessions - in_hours - in_minutes AS unexplained,
       CASE WHEN in_hours > sessions / 2 THEN 'hours' WHEN in_minutes > sessions / 2 THEN 'minutes' END AS usual_unit
FROM mainland_sessions GROUP BY party_id
