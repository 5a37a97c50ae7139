WITH pickups AS (
    SELECT dispatching_base_num, pickup_at,
           lag(pickup_at) OVER (PARTITION BY dispatching_base_num ORDER BY pickup_at) AS pickup_before
    FROM graded_trips
    WHERE reject_reason IS NULL AND dispatching_base_num IS NOT NULL
),
spells AS (
    SELECT *, max(if(pickup_at <= pickup_before + INTERVAL 6 HOUR, NULL, pickup_at))
                  OVER (PARTITION BY dispatching_base_num ORDER BY pickup_at) AS first_pickup_at
    FROM pickups
)
SELECT dispatching_base_num, first_pickup_at, max(pickup_at) AS last_pickup_at, count(*) AS row_count
FROM spells
GROUP BY ALL
