SELECT cab_type, pickup_zone_id, dropoff_zone_id, count(*) AS estimated_trips,
       CAST(sum(count(*)) OVER (PARTITION BY cab_type) AS BIGINT) AS cab_trips
FROM clean_trips
GROUP BY cab_type, pickup_zone_id, dropoff_zone_id
QUALIFY estimated_trips * 1000 >= cab_trips
