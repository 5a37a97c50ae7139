SELECT *
FROM typed_trips
WHERE least(trip_distance, fare_amount, total_amount, trip_duration_min) <= 0 OR trip_duration_min > 300
