WITH delays AS (
    SELECT cab_type, file_year, file_month,
           CAST(date_diff('month', month_start, make_date(file_year, file_month, 1)) AS INTEGER) AS months_late,
           file_period > min(file_period) OVER (PARTITION BY cab_type, pickup_at, dropoff_at, pickup_zone_id) AS resent,
           count(*) OVER (PARTITION BY cab_type, file_period) AS file_trips
    FROM dated_trips
)
SELECT cab_type, file_year, file_month, months_late, count(*) AS trip_count, count(*) FILTER (resent) AS resent_count,
       count(*) / max(file_trips) AS file_share
FROM delays
GROUP BY ALL
