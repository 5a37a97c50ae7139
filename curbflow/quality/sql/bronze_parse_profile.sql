WITH given AS (
    SELECT cab_type, file_year, file_month, count(*) AS file_rows,
           [count(coalesce(tpep_pickup_datetime, lpep_pickup_datetime, pickup_datetime)),
            count(coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime, dropoff_datetime)),
            count(pulocationid), count(dolocationid), count(trip_distance), count(fare_amount), count(tip_amount),
            count(total_amount), count(passenger_count)] AS given_rows
    FROM source_trips
    GROUP BY ALL
),
parsed AS (
    SELECT cab_type, file_year, file_month,
           [count(pickup_at), count(dropoff_at), count(pickup_zone_id), count(dropoff_zone_id), count(trip_distance),
            count(fare_amount), count(tip_amount), count(total_amount), count(passenger_count)] AS typed_rows
    FROM typed_trips
    GROUP BY ALL
),
per_column AS (
    SELECT *, unnest(generate_series(1, if(cab_type = 'fhv', 4, 9))) AS n
    FROM given JOIN parsed USING (cab_type, file_year, file_month)
)
SELECT cab_type, file_year, file_month,
       ['pickup_at', 'dropoff_at', 'pickup_zone_id', 'dropoff_zone_id', 'trip_distance', 'fare_amount', 'tip_amount',
        'total_amount', 'passenger_count'][n] AS column_name,
       file_rows - given_rows[n] AS null_rows, given_rows[n] - typed_rows[n] AS unreadable_rows,
       typed_rows[n] AS parsed_rows
FROM per_column
