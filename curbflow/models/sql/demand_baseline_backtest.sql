WITH misses AS (
    SELECT *, avg(trips) OVER (PARTITION BY pickup_zone_id, dayofweek(trip_date), hour_of_day ORDER BY trip_date
                               ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) - trips AS miss
    FROM dense_zone_demand
)
SELECT pickup_zone_id, CAST(sum(trips) AS BIGINT) AS actual_trips, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse, avg(miss) AS bias
FROM misses
WHERE trip_date >= '2022-12-29'
GROUP BY ALL
HAVING sum(trips) > 0
