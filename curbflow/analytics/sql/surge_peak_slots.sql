SELECT a.cab_type, a.day_of_week, a.hour_of_day, a.trip_count, a.surge_index,
       CAST(rank() OVER (PARTITION BY a.cab_type ORDER BY a.surge_index DESC) AS INTEGER) AS surge_rank,
       b.surge_index AS other_surge_index, CAST(a.surge_index - b.surge_index AS DECIMAL(18, 3)) AS surge_gap
FROM gold_fare_profile a
LEFT JOIN gold_fare_profile b
    ON a.cab_type <> b.cab_type AND a.day_of_week = b.day_of_week AND a.hour_of_day = b.hour_of_day
QUALIFY surge_rank <= 10
