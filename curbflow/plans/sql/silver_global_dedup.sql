SELECT *, CAST(count(*) OVER copies AS INTEGER) AS file_count
FROM clean_trips
WINDOW copies AS (PARTITION BY cab_type, pickup_at, dropoff_at, pickup_zone_id)
QUALIFY file_year * 100 + file_month = min(file_year * 100 + file_month) OVER copies
