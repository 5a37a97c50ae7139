WITH results AS (
    SELECT 'value_rules' AS check_name, count(*) AS violations
    FROM clean_trips
    WHERE least(trip_distance, fare_amount, total_amount, trip_duration_min) <= 0 OR trip_duration_min > 300
    UNION ALL
    SELECT 'duration', count(*) FROM clean_trips WHERE abs(trip_duration_min * 60 - epoch(dropoff_at - pickup_at)) > 60
    UNION ALL
    SELECT 'zone_range', count(*)
    FROM clean_trips
    WHERE least(pickup_zone_id, dropoff_zone_id) < 1 OR greatest(pickup_zone_id, dropoff_zone_id) > 263
    UNION ALL
    SELECT 'duplicate_keys', count(*) FROM check_duplicate_keys
)
SELECT check_name, (SELECT count(*) FROM clean_trips) AS checked_rows, violations, violations = 0 AS passed
FROM results
