WITH rides AS (SELECT DISTINCT cab_type, pickup_at, dropoff_at, pickup_zone_id, dropoff_zone_id FROM clean_trips),
company AS (
    SELECT *, count(*) OVER (
        PARTITION BY pickup_zone_id, dropoff_zone_id ORDER BY pickup_at
        RANGE BETWEEN INTERVAL 5 MINUTES PRECEDING AND INTERVAL 5 MINUTES FOLLOWING) - 1 AS others
    FROM rides
)
SELECT pickup_zone_id, CAST(hour(pickup_at) AS INTEGER) AS hour_of_day, count(*) AS trip_count,
       count(*) FILTER (WHERE others > 0) AS poolable_trips, poolable_trips / trip_count AS poolable_share
FROM company
GROUP BY 1, 2
