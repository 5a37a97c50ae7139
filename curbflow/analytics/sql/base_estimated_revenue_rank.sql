WITH totals AS (SELECT *, round(CAST(total_amount AS DOUBLE) * 100) AS cents FROM clean_trips WHERE cab_type <> 'fhv'),
by_route AS (SELECT pickup_zone_id, dropoff_zone_id, quantile_disc(cents, 0.5) AS route_price FROM totals GROUP BY ALL),
by_zone AS (SELECT pickup_zone_id, quantile_disc(cents, 0.5) AS zone_price FROM totals GROUP BY ALL),
days AS (
    SELECT dispatching_base_num, trip_date, count(*) AS trip_count, count(route_price) AS route_priced_trips,
           try_cast(sum(coalesce(route_price, zone_price, (SELECT quantile_disc(cents, 0.5) FROM totals), 0)) / 100
                    AS DECIMAL(18, 2)) AS estimated_revenue
    FROM dated_trips
    LEFT JOIN by_route USING (pickup_zone_id, dropoff_zone_id)
    LEFT JOIN by_zone USING (pickup_zone_id)
    WHERE dispatching_base_num IS NOT NULL
    GROUP BY dispatching_base_num, trip_date
)
SELECT *, CAST(rank() OVER (PARTITION BY trip_date ORDER BY estimated_revenue DESC) AS INTEGER) AS revenue_rank
FROM days
