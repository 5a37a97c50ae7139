SELECT pickup_zone_id, dropoff_zone_id, count(*) AS trip_count,
       list_sort(list(trip_duration_min))[(count(*) + 1) // 2] AS median_min,
       list_sort(list(trip_duration_min))[(9 * count(*) + 9) // 10] AS p90_min,
       CAST(rank() OVER (PARTITION BY pickup_zone_id ORDER BY count(*) DESC) AS INTEGER) AS destination_rank
FROM clean_trips
GROUP BY pickup_zone_id, dropoff_zone_id
