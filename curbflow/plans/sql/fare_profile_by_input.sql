-- The fare profile over all files and over two overlapping ranges of them.
WITH inputs AS (
    SELECT 'all' AS input, * FROM dated_trips
    UNION ALL SELECT 'early', * FROM dated_trips WHERE file_period <= 202306
    UNION ALL SELECT 'late', * FROM dated_trips WHERE file_period >= 202305
),
cabs AS (SELECT input, cab_type, sum(fare_amount) AS cab_fares, count(*) AS cab_trips FROM inputs GROUP BY ALL)
SELECT input, cab_type, day_of_week, hour_of_day, count(*) AS trip_count,
       try_cast(round(sum(fare_amount) * 100 / count(*)) / 100 AS DECIMAL(18, 2)) AS avg_fare,
       try_cast(round(sum(tip_amount) * 100 / count(tip_amount)) / 100 AS DECIMAL(18, 2)) AS avg_tip_amount,
       try_cast(round(sum(round(trip_duration_min * 60)) / (6 * count(*))) / 10 AS DECIMAL(18, 1))
           AS avg_duration_min,
       try_cast(round(sum(fare_amount) * max(cab_trips) * 1000 / (max(cab_fares) * count(*))) / 1000
                AS DECIMAL(18, 3)) AS surge_index
FROM inputs JOIN cabs USING (input, cab_type)
WHERE cab_type <> 'fhv'
GROUP BY ALL
