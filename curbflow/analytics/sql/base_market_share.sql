WITH bases AS (
    SELECT translate(trim(dispatching_base_num, ' ' || chr(160)),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS base_code,
           month_start, count(*) AS trip_count, CAST(count(DISTINCT dispatching_base_num) AS INTEGER) AS spelling_count
    FROM dated_trips
    WHERE base_code <> ''
    GROUP BY ALL
)
SELECT *, trip_count / sum(trip_count) OVER market AS market_share,
       CAST(rank() OVER (market ORDER BY trip_count DESC) AS INTEGER) AS share_rank,
       sum(trip_count * trip_count) OVER market / pow(sum(trip_count) OVER market, 2) AS concentration
FROM bases
WINDOW market AS (PARTITION BY month_start)
