WITH rated AS (
    SELECT cab_type, CAST(dayofweek(pickup_at) AS INTEGER) AS day_of_week,
           CAST(hour(pickup_at) AS INTEGER) AS hour_of_day, fare_amount,
           try_cast(trunc(try_cast(ratecodeid AS DOUBLE)) AS INTEGER) AS rate_code
    FROM typed_editions
    WHERE reject_reason IS NULL AND NOT reissued AND cab_type <> 'fhv'
    QUALIFY row_number() OVER (
        PARTITION BY file_year, file_month, cab_type, pickup_at, dropoff_at, pickup_zone_id
        ORDER BY dropoff_zone_id, trip_distance, fare_amount, tip_amount, total_amount, passenger_count, vendor_id,
                 rate_code) = 1
),
cabs AS (
    SELECT cab_type, avg(fare_amount) AS usual, avg(fare_amount) FILTER (rate_code = 1) AS usual_metered
    FROM rated
    GROUP BY ALL
)
SELECT cab_type, day_of_week, hour_of_day, count(*) AS trip_count, count(*) FILTER (rate_code = 1) AS metered_trips,
       avg(fare_amount / usual) AS raw_surge, avg(fare_amount / usual_metered) FILTER (rate_code = 1) AS metered_surge
FROM rated JOIN cabs USING (cab_type)
GROUP BY ALL
