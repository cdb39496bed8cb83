SELECT station_id,
       avg(weekend) AS weekend_share,
       avg(daytime) AS daytime_share,
       avg(working_hours) AS working_hours_share,
       avg(holiday) AS holiday_share,
       avg(national_holiday) AS national_holiday_share,
       avg(municipal_holiday) AS municipal_holiday_share,
       count_if(day_period = 'madrugada') / count(*) AS madrugada_share,
       count_if(day_period = 'manha_cedo') / count(*) AS manha_cedo_share,
       count_if(day_period = 'laboral') / count(*) AS laboral_share,
       count_if(day_period = 'noite') / count(*) AS noite_share,
       count_if(day_period = 'noite_tardia') / count(*) AS noite_tardia_share,
       count_if(season = 'inverno') / count(*) AS inverno_share,
       count_if(season = 'primavera') / count(*) AS primavera_share,
       count_if(season = 'verao') / count(*) AS verao_share,
       count_if(season = 'outono') / count(*) AS outono_share,
       count_if(start_hour NOT BETWEEN 7 AND 17) / count(*) AS rest_share,
       count_if(month(start_time) BETWEEN 6 AND 9) / count(*) AS june_september_share,
       sum(energia_ponta) / nullif(sum(energy_kwh), 0) AS peak_share,
       sum(energia_cheias) / nullif(sum(energy_kwh), 0) AS shoulder_share,
       sum(energia_vazio) / nullif(sum(energy_kwh), 0) AS off_peak_share
FROM holiday_sessions GROUP BY station_id
