SELECT dispatching_base_num, trip_count, revenue_rank
FROM gold_base_rank
WHERE trip_date = DATE '2023-07-04'
ORDER BY revenue_rank, dispatching_base_num
LIMIT 5
