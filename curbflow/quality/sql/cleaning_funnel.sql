SELECT cab_type, file_year, file_month, count(*) AS raw_rows,
       raw_rows - count(*) FILTER (reject_reason = 'bad_time') AS timed_rows,
       timed_rows - count(*) FILTER (reject_reason = 'bad_amount') AS positive_rows,
       positive_rows - count(*) FILTER (reject_reason = 'bad_year') AS in_years_rows,
       in_years_rows - count(*) FILTER (reject_reason = 'bad_order') AS ordered_rows,
       ordered_rows - count(*) FILTER (reject_reason = 'bad_duration') AS duration_rows,
       duration_rows - count(*) FILTER (reject_reason = 'bad_zone') AS zoned_rows,
       count(DISTINCT (pickup_at, dropoff_at, pickup_zone_id)) FILTER (reject_reason IS NULL) AS clean_rows
FROM graded_trips
GROUP BY cab_type, file_year, file_month
