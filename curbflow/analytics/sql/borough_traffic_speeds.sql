WITH speeds AS (
    SELECT pickup_borough AS borough, day_of_week IN (0, 6) AS weekend, hour_of_day, count(*) AS trip_count,
           quantile_disc(floor(CAST(trip_distance AS DOUBLE) * 600 / trip_duration_min + 0.5), 0.5) / 10 AS median_mph
    FROM placed_trips
    WHERE cab_type <> 'fhv' AND pickup_borough = dropoff_borough
    GROUP BY ALL
)
SELECT *, median_mph * sum(trip_count) OVER own / nullif(sum(median_mph * trip_count) OVER own, 0) AS speed_index
FROM speeds
WINDOW own AS (PARTITION BY borough)
