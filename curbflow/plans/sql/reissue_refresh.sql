WITH current_rows AS (
    SELECT 1 FROM yellow_reissues
    UNION ALL
    SELECT 1 FROM source_trips
    WHERE cab_type <> 'yellow'
       OR file_year * 100 + file_month NOT IN (SELECT file_year * 100 + file_month FROM yellow_reissues)
)
SELECT 'bronze_raw_trips' AS table_name, count(*) AS row_count, count(*) AS trip_count FROM current_rows
UNION ALL
SELECT 'silver_clean_trips', count(*), count(*) FROM silver_month_reload
UNION ALL
SELECT 'gold_zone_demand', count(DISTINCT (pickup_zone_id, date_trunc('hour', pickup_at))), count(*)
FROM silver_month_reload WHERE cab_type <> 'fhv'
UNION ALL
SELECT 'gold_fare_profile', count(DISTINCT (cab_type, dayofweek(pickup_at), hour(pickup_at))), count(*)
FROM silver_month_reload WHERE cab_type <> 'fhv'
UNION ALL
SELECT 'gold_base_rank', count(DISTINCT (dispatching_base_num, CAST(pickup_at AS DATE))), count(*)
FROM silver_month_reload WHERE dispatching_base_num IS NOT NULL
