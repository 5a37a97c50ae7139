WITH top_days AS (
    SELECT *, lag(trip_date) OVER (PARTITION BY dispatching_base_num ORDER BY trip_date) AS day_before
    FROM gold_base_rank
    WHERE revenue_rank <= 5
),
streaks AS (
    SELECT *, max(if(day_before = trip_date - 1, NULL, trip_date))
                  OVER (PARTITION BY dispatching_base_num ORDER BY trip_date) AS first_date
    FROM top_days
)
SELECT dispatching_base_num, first_date, max(trip_date) AS last_date, CAST(count(*) AS INTEGER) AS day_count,
       CAST(sum(trip_count) AS BIGINT) AS trip_count, min(revenue_rank) AS best_rank
FROM streaks
GROUP BY ALL
