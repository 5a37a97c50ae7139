WITH distinct_trips AS (
    SELECT DISTINCT cab_type, pickup_at, dropoff_at, pickup_zone_id, pickup_borough FROM placed_trips
),
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, pickup_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM distinct_trips
)
SELECT pickup_borough AS borough, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS trip_count,
       count(*) FILTER (cab_type = 'fhv') AS fhv_trips
FROM windowed
GROUP BY ALL
