-- The daily ranking of bases over all files and over two overlapping ranges of them.
WITH inputs AS (
    SELECT 'all' AS input, * FROM dated_trips
    UNION ALL SELECT 'early', * FROM dated_trips WHERE file_period <= 202306
    UNION ALL SELECT 'late', * FROM dated_trips WHERE file_period >= 202305
)
SELECT input, dispatching_base_num, trip_date, count(*) AS trip_count,
       CAST(0 AS DECIMAL(18, 2)) AS total_revenue, CAST(0 AS DECIMAL(18, 2)) AS avg_fare,
       CAST(rank() OVER (PARTITION BY input, trip_date ORDER BY count(*) DESC) AS INTEGER) AS revenue_rank
FROM inputs
WHERE dispatching_base_num IS NOT NULL
GROUP BY input, dispatching_base_num, trip_date
