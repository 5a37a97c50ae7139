SELECT cab_type, pickup_at, dropoff_at, pickup_zone_id, count(DISTINCT (file_year, file_month)) AS cnt
FROM graded_trips
WHERE reject_reason IS NULL
GROUP BY ALL
HAVING cnt > 1
