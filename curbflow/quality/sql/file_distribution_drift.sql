WITH buckets AS (
    UNPIVOT (
        SELECT cab_type, file_year, file_month, hour_of_day AS pickup_hour, pickup_zone_id,
               CAST(round(log2(CAST(COLUMNS('trip_duration_min|trip_distance|fare_amount') AS DOUBLE))) AS INTEGER)
        FROM dated_trips
    ) ON COLUMNS(* EXCLUDE (cab_type, file_year, file_month)) INTO NAME feature VALUE bucket
),
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY cab_type, feature ORDER BY file_year, file_month) AS file_no FROM buckets
),
counts AS (
    SELECT cab_type, feature, file_no + age AS compared_no, bucket,
           count(*) FILTER (age = 0) AS now, count(*) FILTER (age = 1) AS earlier
    FROM (SELECT *, unnest([0, 1]) AS age FROM numbered)
    GROUP BY ALL
),
files AS (
    SELECT cab_type, file_year, file_month, feature, file_no AS compared_no, count(*) AS trip_count,
           lag(count(*)) OVER (PARTITION BY cab_type, feature ORDER BY file_no) AS earlier_trip_count
    FROM numbered
    GROUP BY cab_type, file_year, file_month, feature, file_no
),
compared AS (
    SELECT *, (now + earlier) / (trip_count + earlier_trip_count) AS pooled
    FROM files JOIN counts USING (cab_type, feature, compared_no)
    WHERE compared_no > 1
),
rotated AS (
    SELECT cab_type, feature, compared_no, hours, (bucket + 24 + age * hours) % 24 AS hour,
           sqrt(earlier_trip_count / trip_count) AS scale, sum(now * (1 - age)) AS a, sum(earlier * age) AS b
    FROM (SELECT *, unnest([0, 1]) AS age FROM (SELECT *, unnest(range(-11, 13)) AS hours FROM compared))
    WHERE feature = 'pickup_hour'
    GROUP BY ALL
),
misfits AS (
    SELECT cab_type, feature, compared_no, hours, sum(pow(a * scale - b / scale, 2) / nullif(a + b, 0)) AS misfit
    FROM rotated
    GROUP BY ALL
),
clocks AS (
    SELECT cab_type, feature, compared_no, CAST(arg_min(hours, (misfit, hours)) AS INTEGER) AS clock_shift_hours,
           max(misfit) FILTER (hours = 0) AS unrotated
    FROM misfits
    GROUP BY ALL
    HAVING min(misfit) <= least(unrotated / 2, unrotated - 25)
)
SELECT cab_type, file_year, file_month, feature, trip_count, earlier_trip_count, clock_shift_hours,
       sum(abs(now / trip_count - earlier / earlier_trip_count)) / 2 AS shift,
       sum(sqrt(2 / pi() * pooled * (1 - pooled) * (1 / trip_count + 1 / earlier_trip_count))) / 2 AS noise,
       shift - 2 * noise > 0.1 OR clock_shift_hours IS NOT NULL AS alert
FROM compared LEFT JOIN clocks USING (cab_type, feature, compared_no)
GROUP BY cab_type, file_year, file_month, feature, trip_count, earlier_trip_count, clock_shift_hours
