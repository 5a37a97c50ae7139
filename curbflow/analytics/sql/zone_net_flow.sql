WITH leaving AS (
    SELECT pickup_zone_id AS zone_id, day_of_week, hour_of_day, count(*) AS departed FROM dated_trips GROUP BY ALL
),
arriving AS (
    SELECT dropoff_zone_id AS zone_id, CAST(dayofweek(dropoff_at) AS INTEGER) AS day_of_week,
           CAST(hour(dropoff_at) AS INTEGER) AS hour_of_day, count(*) AS arrived
    FROM clean_trips
    GROUP BY ALL
),
balance AS (
    SELECT zone_id, day_of_week, hour_of_day, coalesce(departed, 0) AS pickups, coalesce(arrived, 0) AS dropoffs,
           dropoffs - pickups AS net_inflow
    FROM leaving FULL JOIN arriving USING (zone_id, day_of_week, hour_of_day)
)
SELECT *, CAST(sum(net_inflow) OVER (PARTITION BY zone_id, day_of_week ORDER BY hour_of_day) AS BIGINT) AS running_net
FROM balance
