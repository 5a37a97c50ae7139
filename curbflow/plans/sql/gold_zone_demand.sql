SELECT * EXCLUDE (input) FROM zone_demand_by_input WHERE input = 'all'
