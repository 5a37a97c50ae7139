WITH paid AS (
    SELECT cab_type, pickup_zone_id, try_cast(payment_type AS INTEGER) AS paid_by,
           CAST(fare_amount AS DOUBLE) AS fare, CAST(tip_amount AS DOUBLE) AS tip
    FROM typed_editions
    WHERE reject_reason IS NULL AND NOT reissued AND cab_type <> 'fhv'
    QUALIFY row_number() OVER (
        PARTITION BY file_year, file_month, cab_type, pickup_at, dropoff_at, pickup_zone_id
        ORDER BY dropoff_zone_id, trip_distance, fare_amount, tip_amount, total_amount, passenger_count, vendor_id,
                 paid_by) = 1
)
SELECT cab_type, pickup_zone_id, count(*) AS trip_count, count(*) FILTER (paid_by = 2) / count(*) AS cash_share,
       sum(tip) / sum(fare) AS recorded_tip_rate,
       sum(tip) FILTER (paid_by = 1) / sum(fare) FILTER (paid_by = 1) AS card_tip_rate,
       card_tip_rate * coalesce(sum(fare) FILTER (paid_by = 2 AND tip = 0), 0) AS unrecorded_tips
FROM paid
WHERE tip IS NOT NULL
GROUP BY cab_type, pickup_zone_id
