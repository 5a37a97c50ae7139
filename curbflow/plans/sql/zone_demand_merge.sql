SELECT * EXCLUDE (input)
FROM zone_demand_by_input
WHERE input IN ('early', 'late')
QUALIFY input = max(input) OVER (PARTITION BY pickup_zone_id, trip_date, hour_of_day)
