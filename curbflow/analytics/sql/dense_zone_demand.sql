-- Zone demand with a row for every hour from 2022-12-01 to 2024-01-31, in each zone with a trip in them.
WITH covered AS (SELECT * FROM gold_zone_demand WHERE trip_date BETWEEN '2022-12-01' AND '2024-01-31'),
hours AS (
    SELECT pickup_zone_id, DATE '2022-12-01' + CAST(n // 24 AS INTEGER) AS trip_date,
           CAST(n % 24 AS INTEGER) AS hour_of_day
    FROM (SELECT pickup_zone_id, unnest(range(427 * 24)) AS n FROM (SELECT DISTINCT pickup_zone_id FROM covered))
)
SELECT pickup_zone_id, trip_date, hour_of_day, coalesce(trip_count, 0) AS trips
FROM hours LEFT JOIN covered USING (pickup_zone_id, trip_date, hour_of_day)
