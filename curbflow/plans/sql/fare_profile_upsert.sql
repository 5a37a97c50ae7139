SELECT * EXCLUDE (input)
FROM fare_profile_by_input
WHERE (cab_type = 'green') = (input = 'all')
QUALIFY input = max(input) OVER (PARTITION BY cab_type, day_of_week, hour_of_day)
