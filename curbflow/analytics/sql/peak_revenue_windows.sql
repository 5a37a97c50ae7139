WITH windows AS (
    SELECT pickup_zone_id, hour_of_day, count(*) AS trip_count,
           try_cast(sum(round(CAST(total_amount AS DOUBLE) * 100)) / 100 AS DECIMAL(18, 2)) AS revenue
    FROM dated_trips
    WHERE cab_type <> 'fhv'
    GROUP BY ALL
)
SELECT *, CAST(row_number() OVER best AS INTEGER) AS revenue_position,
       CAST(sum(revenue) OVER best AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS cumulative_share,
       sum(revenue) OVER best - revenue < 0.8 * sum(revenue) OVER () AS is_peak
FROM windows
WINDOW best AS (ORDER BY revenue DESC, pickup_zone_id, hour_of_day)
