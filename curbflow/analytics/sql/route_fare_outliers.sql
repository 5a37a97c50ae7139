WITH fares AS (SELECT *, round(CAST(fare_amount AS DOUBLE) * 100) AS cents FROM clean_trips WHERE cab_type <> 'fhv'),
quartiles AS (
    SELECT pickup_zone_id, dropoff_zone_id, list_sort(list(cents))[(count(*) + 3) // 4] AS low,
           list_sort(list(cents))[(3 * count(*) + 3) // 4] AS high
    FROM fares
    GROUP BY pickup_zone_id, dropoff_zone_id
    HAVING count(*) >= 8
)
SELECT file_year, file_month, cab_type, pickup_at, dropoff_at, pickup_zone_id, dropoff_zone_id,
       try_cast(cents / 100 AS DECIMAL(18, 2)) AS fare, try_cast(low / 100 AS DECIMAL(18, 2)) AS lower_quartile,
       try_cast(high / 100 AS DECIMAL(18, 2)) AS upper_quartile
FROM fares JOIN quartiles USING (pickup_zone_id, dropoff_zone_id)
WHERE cents NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
