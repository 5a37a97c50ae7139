SELECT pickup_zone_id, hour_of_day, CAST(count(*) FILTER (trips > 0) AS INTEGER) AS active_days,
       avg(trips) AS mean_trips, stddev_pop(trips) AS stddev_trips, stddev_pop(trips) / avg(trips) AS variation,
       CAST(rank() OVER (PARTITION BY hour_of_day ORDER BY sum(trips) DESC) AS INTEGER) AS demand_rank
FROM dense_zone_demand
GROUP BY pickup_zone_id, hour_of_day
HAVING sum(trips) > 0
