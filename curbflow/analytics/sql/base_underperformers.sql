WITH weekly AS (
    SELECT dispatching_base_num, CAST(date_trunc('week', trip_date) AS DATE) AS week_start, sum(trip_count) AS trips
    FROM gold_base_rank
    GROUP BY ALL
),
weeks AS (
    SELECT dispatching_base_num, DATE '2022-12-05' + 7 * CAST(unnest(range(60)) AS INTEGER) AS week_start
    FROM (SELECT DISTINCT dispatching_base_num FROM weekly)
),
compared AS (
    SELECT dispatching_base_num, week_start, CAST(coalesce(trips, 0) AS BIGINT) AS trip_count,
           avg(coalesce(trips, 0)) OVER (PARTITION BY dispatching_base_num ORDER BY week_start
                                         ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS usual_trips
    FROM weeks LEFT JOIN weekly USING (dispatching_base_num, week_start)
)
SELECT *, trip_count / usual_trips AS volume_ratio
FROM compared
WHERE week_start BETWEEN '2023-01-02' AND '2024-01-22' AND usual_trips >= 4 AND 2 * trip_count < usual_trips
