SELECT hour_of_day, avg_fare, surge_index
FROM gold_fare_profile
WHERE cab_type = 'yellow' AND day_of_week = 5
ORDER BY surge_index DESC, hour_of_day
