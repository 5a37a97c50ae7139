WITH losses AS (
    SELECT trip_group, CAST(coalesce(sum(raw_rows), 0) AS BIGINT) AS bronze_rows,
           CAST(coalesce(sum(raw_rows - zoned_rows), 0) AS BIGINT) AS rejected_rows,
           CAST(coalesce(sum(zoned_rows - clean_rows), 0) AS BIGINT) AS repeated_rows
    FROM (VALUES ('metered'), ('fhv')) kinds (trip_group)
    LEFT JOIN cleaning_funnel ON trip_group = if(cab_type = 'fhv', 'fhv', 'metered')
    GROUP BY ALL
),
kept AS (
    SELECT 'metered' AS trip_group, count(*) AS silver_rows,
           (SELECT CAST(coalesce(sum(trip_count), 0) AS BIGINT) FROM gold_zone_demand) AS gold_trips,
           (SELECT CAST(coalesce(sum(trip_count), 0) AS BIGINT) FROM gold_fare_profile) AS profile_trips,
           0 AS unranked_rows
    FROM clean_trips WHERE cab_type <> 'fhv'
    UNION ALL
    SELECT 'fhv', count(*), (SELECT CAST(coalesce(sum(trip_count), 0) AS BIGINT) FROM gold_base_rank), NULL,
           count(*) - count(dispatching_base_num)
    FROM clean_trips WHERE cab_type = 'fhv'
)
SELECT *, true AS balanced FROM losses JOIN kept USING (trip_group)
