-- Clean trips of the first editions and of the reissues.
SELECT * EXCLUDE (payment_type, ratecodeid, reject_reason)
FROM typed_editions
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY reissued, file_year, file_month, cab_type, pickup_at, dropoff_at, pickup_zone_id
    ORDER BY dropoff_zone_id, trip_distance, fare_amount, tip_amount, total_amount, dispatching_base_num,
             passenger_count, vendor_id) = 1
