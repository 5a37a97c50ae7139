WITH fares AS (
    SELECT *, avg(fare_amount) OVER (PARTITION BY cab_type, pickup_zone_id) AS zone_fare,
           avg(fare_amount) OVER (PARTITION BY cab_type) AS city_fare
    FROM placed_trips
    WHERE cab_type <> 'fhv'
)
SELECT cab_type, pickup_zone_id, day_of_week, hour_of_day, pickup_borough AS borough, count(*) AS trip_count,
       avg(fare_amount) AS avg_fare, avg(fare_amount / zone_fare) AS zone_surge,
       avg(fare_amount / city_fare) AS city_surge
FROM fares
GROUP BY ALL
