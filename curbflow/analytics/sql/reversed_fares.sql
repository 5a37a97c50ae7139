SELECT t.file_year, t.file_month, cab_type, pickup_at, dropoff_at, pickup_zone_id, t.total_amount,
       count(*) AS reversal_count,
       min((r.file_year - t.file_year) * 12 + r.file_month - t.file_month) AS months_to_reversal
FROM clean_trips t JOIN typed_trips r USING (cab_type, pickup_at, dropoff_at, pickup_zone_id, dropoff_zone_id)
WHERE r.total_amount = -t.total_amount
GROUP BY ALL
