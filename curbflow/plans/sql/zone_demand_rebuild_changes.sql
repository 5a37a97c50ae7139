SELECT pickup_zone_id, trip_date, hour_of_day, n.trip_count, n.avg_fare, n.avg_distance, n.avg_tip_pct,
       CASE WHEN o.trip_count IS NULL THEN 'insert' WHEN n.trip_count IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       o.trip_count AS old_trip_count
FROM gold_zone_demand o
FULL JOIN (SELECT * FROM zone_demand_by_input WHERE input = 'reissued') n
    USING (pickup_zone_id, trip_date, hour_of_day)
WHERE (o.trip_count, o.avg_fare, o.avg_distance, o.avg_tip_pct)
      IS DISTINCT FROM (n.trip_count, n.avg_fare, n.avg_distance, n.avg_tip_pct)
