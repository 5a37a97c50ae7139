SELECT *
FROM typed_trips
WHERE least(pickup_zone_id, dropoff_zone_id) < 1 OR greatest(pickup_zone_id, dropoff_zone_id) > 263
