SELECT pickup_zone_id, trip_date, list(trips ORDER BY hour_of_day) AS hourly_trips,
       CAST(sum(trips) AS BIGINT) AS day_trips
FROM dense_zone_demand
GROUP BY ALL
