-- One row for each source row or trip in each layer table, with the key of the gold row that counts it.
SELECT 'bronze_raw_trips' AS table_name, file_year, file_month, NULL AS gold_key FROM source_trips
UNION ALL
SELECT 'silver_clean_trips', file_year, file_month, NULL FROM clean_trips
UNION ALL
SELECT 'gold_zone_demand', file_year, file_month, concat_ws('/', pickup_zone_id, trip_date, hour_of_day)
FROM dated_trips WHERE cab_type <> 'fhv'
UNION ALL
SELECT 'gold_fare_profile', file_year, file_month, concat_ws('/', cab_type, day_of_week, hour_of_day)
FROM dated_trips WHERE cab_type <> 'fhv'
UNION ALL
SELECT 'gold_base_rank', file_year, file_month, concat_ws('/', trip_date, dispatching_base_num)
FROM dated_trips WHERE dispatching_base_num IS NOT NULL
