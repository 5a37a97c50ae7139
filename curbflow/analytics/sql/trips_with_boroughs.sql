SELECT file_year, file_month, cab_type, pickup_at, dropoff_at, pickup_zone_id, dropoff_zone_id,
       pickup_borough, pickup_zone_name, dropoff_borough, dropoff_zone_name
FROM placed_trips
