WITH days AS (
    SELECT pickup_zone_id, trip_date, CAST(sum(trips) AS BIGINT) AS trip_count FROM dense_zone_demand GROUP BY ALL
),
expected AS (
    SELECT *, avg(trip_count) OVER (PARTITION BY pickup_zone_id, dayofweek(trip_date) ORDER BY trip_date
                                    ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS expected_trips
    FROM days
)
SELECT *, (trip_count - expected_trips) / sqrt(greatest(expected_trips, 1)) AS score,
       if(score > 0, 'spike', 'drop') AS direction
FROM expected
WHERE trip_date >= '2022-12-29' AND abs(score) >= 3
