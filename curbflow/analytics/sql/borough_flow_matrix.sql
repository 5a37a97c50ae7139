SELECT cab_type, pickup_borough, dropoff_borough, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY cab_type, pickup_borough) AS origin_share,
       avg(trip_duration_min) AS avg_duration_min, avg(fare_amount) AS avg_fare
FROM placed_trips
GROUP BY cab_type, pickup_borough, dropoff_borough
