-- Clean trips with the calendar fields of their pickup, and their file month as yyyyMM.
SELECT *, CAST(pickup_at AS DATE) AS trip_date, CAST(date_trunc('month', pickup_at) AS DATE) AS month_start,
       CAST(dayofweek(pickup_at) AS INTEGER) AS day_of_week, CAST(hour(pickup_at) AS INTEGER) AS hour_of_day,
       file_year * 100 + file_month AS file_period
FROM clean_trips
