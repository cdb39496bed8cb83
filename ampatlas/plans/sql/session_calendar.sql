SELECT record_id, start_month, start_year, start_hour, day_of_week, weekend, daytime, working_hours, day_period,
       season, national_holiday, municipal_holiday, holiday, holiday_name, day_type
FROM holiday_sessions
