WITH facts AS (
    SELECT *, strftime(pickup_at, '%Y-%m') AS month_text, strftime(pickup_at, '%H') AS hour_text FROM placed_trips
)
SELECT coalesce(facts.cab_type, 'ALL') AS cab_type, coalesce(pickup_borough, 'ALL') AS borough,
       coalesce(month_text, 'ALL') AS pickup_month, coalesce(hour_text, 'ALL') AS pickup_hour, count(*) AS trip_count,
       try_cast(sum(round(CAST(total_amount AS DOUBLE) * 100)) / 100 AS DECIMAL(18, 2)) AS revenue,
       avg(trip_duration_min) AS avg_duration_min, CAST(count(DISTINCT pickup_zone_id) AS INTEGER) AS zone_count
FROM facts
GROUP BY CUBE (facts.cab_type, pickup_borough, month_text, hour_text)
HAVING count(*) > 0
