WITH expected AS (
    SELECT ['yellow', 'green', 'fhv'][1 + n // 72] AS cab_type, CAST(2019 + n % 72 // 12 AS INTEGER) AS file_year,
           CAST(1 + n % 12 AS INTEGER) AS file_month,
           printf('%s_tripdata_%d-%02d.parquet', cab_type, file_year, file_month) AS file_name
    FROM range(216) r(n)
),
contents AS (
    SELECT cab_type, file_year, file_month, count(*) AS file_rows,
           count(DISTINCT day(pickup_at)) FILTER (year(pickup_at) = file_year AND month(pickup_at) = file_month)
               AS days_seen
    FROM typed_trips
    GROUP BY cab_type, file_year, file_month
)
SELECT cab_type, file_year, file_month, file_name,
       CASE WHEN modified_at IS NULL THEN 'missing' WHEN footer IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
       coalesce(file_rows, 0) AS row_count,
       CAST(day(last_day(make_date(file_year, file_month, 1))) - coalesce(days_seen, 0) AS INTEGER) AS empty_days
FROM expected LEFT JOIN trip_files USING (file_name) LEFT JOIN contents USING (cab_type, file_year, file_month)
