SELECT pickup_zone_id, CAST(round(sum(trip_count) * 100 / count(*)) / 100 AS DECIMAL(18, 2)) AS avg_trips
FROM gold_zone_demand
WHERE dayname(trip_date) = 'Monday' AND hour_of_day IN (7, 8, 9)
GROUP BY ALL
ORDER BY avg_trips DESC, pickup_zone_id
LIMIT 10
