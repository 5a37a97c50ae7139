SELECT file_year, file_month, cab_type, pickup_at, dropoff_at, pickup_zone_id,
       count(*) AS row_count, count(DISTINCT trip) AS variant_count,
       count(DISTINCT dispatching_base_num) AS base_count, count(DISTINCT dropoff_zone_id) AS dropoff_zone_count,
       min(fare_amount) AS min_fare, max(fare_amount) AS max_fare
FROM graded_trips trip
WHERE reject_reason IS NULL
GROUP BY ALL
HAVING variant_count > 1
