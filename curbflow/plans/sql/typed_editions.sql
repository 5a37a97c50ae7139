-- Typed rows of the first editions and, marked as such, of the reissues, with the first rule each fails.
WITH editions AS (
    SELECT *, false AS reissued FROM source_trips
    UNION ALL BY NAME
    SELECT CAST(COLUMNS(* EXCLUDE (file_year, file_month)) AS VARCHAR), 'yellow' AS cab_type, file_year, file_month,
           true AS reissued
    FROM yellow_reissues
),
parsed AS (
    SELECT *,
           list_transform(
               [coalesce(tpep_pickup_datetime, lpep_pickup_datetime, pickup_datetime),
                coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime, dropoff_datetime)],
               lambda t: CASE WHEN regexp_full_match(
                   t, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?( ?(Z|[+-]\d\d(:?\d\d)?))?)? *')
               THEN try_cast(regexp_extract(t, '^.{10}([ T][0-9:.]+)?') AS TIMESTAMP) END) AS times,
           list_transform(
               [pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, tip_amount, total_amount],
               lambda n: CASE WHEN regexp_full_match(n, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN trim(n) END
           ) AS numbers
    FROM editions
),
converted AS (
    SELECT *,
           list_transform(numbers[1:3], lambda n: try_cast(trunc(try_cast(n AS DOUBLE)) AS INTEGER)) AS wholes,
           list_transform(numbers[4:7], lambda n: if(isfinite(try_cast(n AS FLOAT)), try_cast(n AS FLOAT), NULL))
               AS amounts
    FROM parsed
),
named AS (
    SELECT cab_type, times[1] AS pickup_at, times[2] AS dropoff_at,
           wholes[1] AS pickup_zone_id, wholes[2] AS dropoff_zone_id,
           amounts[1] AS trip_distance, amounts[2] AS fare_amount, amounts[3] AS tip_amount,
           amounts[4] AS total_amount, wholes[3] AS passenger_count,
           (floor(epoch(times[2])) - floor(epoch(times[1]))) / 60 AS trip_duration_min,
           dispatching_base_num, file_year, file_month, vendorid AS vendor_id, payment_type, ratecodeid, reissued
    FROM converted
)
SELECT *,
       CASE WHEN pickup_at IS NULL OR dropoff_at IS NULL THEN 'bad_time'
            WHEN cab_type <> 'fhv'
                 AND least(coalesce(fare_amount, 0), coalesce(trip_distance, 0), coalesce(total_amount, 0)) <= 0
                THEN 'bad_amount'
            WHEN year(pickup_at) NOT BETWEEN 2019 AND 2024 THEN 'bad_year'
            WHEN dropoff_at <= pickup_at THEN 'bad_order'
            WHEN trip_duration_min NOT BETWEEN 1 AND 300 THEN 'bad_duration'
            WHEN coalesce(pickup_zone_id, 0) NOT BETWEEN 1 AND 263
                 OR coalesce(dropoff_zone_id, 0) NOT BETWEEN 1 AND 263 THEN 'bad_zone'
       END AS reject_reason
FROM named
