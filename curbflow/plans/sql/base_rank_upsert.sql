SELECT * EXCLUDE (input)
FROM base_rank_by_input
WHERE input IN ('early', 'late')
QUALIFY input = max(input) OVER (PARTITION BY dispatching_base_num, trip_date)
