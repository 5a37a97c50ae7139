SELECT * EXCLUDE (input) FROM base_rank_by_input WHERE input = 'all'
