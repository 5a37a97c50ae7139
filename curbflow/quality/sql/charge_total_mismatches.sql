WITH amounts AS (
    SELECT cab_type, file_year, file_month, vendorid AS vendor_id,
           list_transform(
               [total_amount, fare_amount, extra, tip_amount, tolls_amount, congestion_surcharge, airport_fee],
               lambda n: CASE WHEN regexp_full_match(n, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                                   AND isfinite(try_cast(n AS FLOAT))
                              THEN round(CAST(try_cast(n AS FLOAT) AS DOUBLE) * 100) END) AS cents,
           cents[1] - list_sum(cents[2:]) AS gap
    FROM source_trips
)
SELECT cab_type, file_year, file_month, vendor_id, count(*) AS checked_rows,
       count(*) FILTER (gap > 0) AS overstated_rows, count(*) FILTER (gap < 0) AS understated_rows,
       try_cast(sum(gap) / 100 AS DECIMAL(18, 2)) AS net_gap
FROM amounts
WHERE cents[1] IS NOT NULL AND cents[2] IS NOT NULL
GROUP BY ALL
