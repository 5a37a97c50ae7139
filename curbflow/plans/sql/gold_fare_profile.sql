SELECT * EXCLUDE (input) FROM fare_profile_by_input WHERE input = 'all'
