WITH hours AS (SELECT *, trip_date + to_hours(hour_of_day) AS began FROM gold_zone_demand)
SELECT pickup_zone_id, trip_date, hour_of_day, trip_count, CAST(dayofweek(trip_date) AS INTEGER) AS day_of_week,
       coalesce(max(trip_count) OVER (own RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0)
           AS lag_1h,
       coalesce(max(trip_count) OVER (own RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0)
           AS lag_24h,
       coalesce(max(trip_count) OVER (own RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING), 0)
           AS lag_168h,
       coalesce(sum(trip_count) OVER (own RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0)
           / 168 AS mean_prev_168h,
       CAST(coalesce(sum(trip_count) OVER (
           ORDER BY began RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) AS BIGINT)
           AS city_prev_hour
FROM hours
WINDOW own AS (PARTITION BY pickup_zone_id ORDER BY began)
