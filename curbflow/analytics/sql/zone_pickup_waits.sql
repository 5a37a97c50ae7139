WITH trips AS (
    SELECT * FROM clean_trips
    QUALIFY row_number() OVER (
        PARTITION BY cab_type, pickup_at, dropoff_at, pickup_zone_id ORDER BY file_year, file_month
    ) = 1
),
events AS (
    SELECT cab_type, dropoff_zone_id AS zone_id, date_trunc('second', dropoff_at) AS time, 1 AS step FROM trips
    UNION ALL
    SELECT cab_type, pickup_zone_id, date_trunc('second', pickup_at), -1 FROM trips
),
levelled AS (
    SELECT *, row_number() OVER in_turn AS turn, sum(step) OVER in_turn + if(step < 0, 1, 0) AS level
    FROM events
    WINDOW in_turn AS (PARTITION BY cab_type, zone_id ORDER BY time, step DESC ROWS UNBOUNDED PRECEDING)
),
waits AS (
    SELECT *, date_diff('second', time, lead(time) OVER (PARTITION BY cab_type, zone_id, level ORDER BY turn)) AS seconds
    FROM levelled
    QUALIFY step > 0
)
SELECT cab_type, zone_id, CAST(hour(time) AS INTEGER) AS hour_of_day, count(*) AS dropoffs,
       count(*) FILTER (seconds <= 3600) AS followed_dropoffs,
       avg(seconds) FILTER (seconds <= 3600) / 60 AS avg_wait_min,
       avg(least(seconds, 3600)) / 60 AS avg_idle_min
FROM waits
GROUP BY ALL
