-- Zone demand over all files, over two overlapping ranges of them, and with the reissues in place.
WITH inputs AS (
    SELECT 'all' AS input, * FROM clean_trips
    UNION ALL SELECT 'early', * FROM clean_trips WHERE file_year * 100 + file_month <= 202306
    UNION ALL SELECT 'late', * FROM clean_trips WHERE file_year * 100 + file_month >= 202305
    UNION ALL SELECT 'reissued', * FROM silver_month_reload
)
SELECT input, pickup_zone_id, CAST(pickup_at AS DATE) AS trip_date, CAST(hour(pickup_at) AS INTEGER) AS hour_of_day,
       count(*) AS trip_count,
       try_cast(round(sum(fare_amount) * 100 / count(*)) / 100 AS DECIMAL(10, 2)) AS avg_fare,
       try_cast(round(sum(trip_distance) * 100 / count(*)) / 100 AS DECIMAL(10, 2)) AS avg_distance,
       try_cast(round(sum(tip_amount / fare_amount) * 10000 / count(tip_amount)) / 10000 AS DECIMAL(10, 4))
           AS avg_tip_pct
FROM inputs
WHERE cab_type <> 'fhv'
GROUP BY ALL
