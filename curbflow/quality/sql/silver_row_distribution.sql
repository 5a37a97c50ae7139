SELECT cab_type, count(*) AS total_rows, min(pickup_at) AS min_pickup, max(pickup_at) AS max_pickup
FROM clean_trips
GROUP BY ALL
ORDER BY total_rows DESC, cab_type
