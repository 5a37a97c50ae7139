WITH steps AS (
    SELECT cab_type, pickup_at AS moment, 1 AS step FROM clean_trips
    UNION ALL
    SELECT cab_type, dropoff_at, -1 FROM clean_trips
),
levels AS (SELECT *, CAST(sum(step) OVER (PARTITION BY cab_type ORDER BY moment) AS BIGINT) AS under_way FROM steps)
SELECT cab_type, CAST(moment AS DATE) AS trip_date, count(*) AS trip_count, max(under_way) AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels
WHERE step = 1
GROUP BY ALL
