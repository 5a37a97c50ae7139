WITH daily AS (
    SELECT pickup_zone_id, hour_of_day,
           sum(fare_amount) * sum(count(*)) OVER own / (sum(sum(fare_amount)) OVER own * count(*)) AS surge
    FROM dated_trips
    WHERE cab_type <> 'fhv'
    GROUP BY pickup_zone_id, trip_date, hour_of_day
    WINDOW own AS (PARTITION BY pickup_zone_id)
)
SELECT pickup_zone_id, hour_of_day, CAST(count(*) AS INTEGER) AS day_count, avg(surge) AS mean_surge,
       stddev_samp(surge) AS surge_stddev, count(*) FILTER (surge > 1.1) / count(*) AS surge_day_share
FROM daily
GROUP BY ALL
HAVING count(*) >= 5
