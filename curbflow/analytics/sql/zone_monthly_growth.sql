WITH months AS (
    SELECT pickup_zone_id, month_start, count(*) FILTER (cab_type = 'yellow') AS yellow_trips,
           count(*) FILTER (cab_type = 'green') AS green_trips, count(*) FILTER (cab_type = 'fhv') AS fhv_trips,
           count(*) AS trip_count
    FROM dated_trips
    GROUP BY ALL
)
SELECT m.*, m.fhv_trips / m.trip_count AS fhv_share, coalesce(p.trip_count, 0) AS previous_trips,
       (m.trip_count - p.trip_count) / p.trip_count AS growth
FROM months m
LEFT JOIN months p ON p.pickup_zone_id = m.pickup_zone_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
