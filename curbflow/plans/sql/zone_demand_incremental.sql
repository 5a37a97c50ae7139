WITH loads AS (
    SELECT pickup_zone_id, trip_date, hour_of_day,
           max(CASE WHEN file_period <= 202306 THEN 1 WHEN file_period = 202307 THEN 2 ELSE 3 END) AS last_load
    FROM dated_trips
    WHERE cab_type <> 'fhv'
    GROUP BY ALL
)
SELECT * FROM gold_zone_demand JOIN loads USING (pickup_zone_id, trip_date, hour_of_day)
