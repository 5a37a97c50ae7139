SELECT count(*) AS total_rows,
       total_rows - count(pickup_at) AS null_pickup, total_rows - count(dropoff_at) AS null_dropoff,
       total_rows - count(pickup_zone_id) AS null_pu_zone, total_rows - count(dropoff_zone_id) AS null_do_zone,
       total_rows - count(trip_distance) AS null_distance, total_rows - count(fare_amount) AS null_fare
FROM clean_trips
