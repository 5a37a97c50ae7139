WITH RECURSIVE zones AS (
    SELECT pickup_zone_id AS zone_id FROM clean_trips UNION SELECT dropoff_zone_id FROM clean_trips
),
strongest AS (
    SELECT pickup_zone_id AS zone_id, dropoff_zone_id AS main_destination_id
    FROM clean_trips
    WHERE pickup_zone_id <> dropoff_zone_id
    GROUP BY pickup_zone_id, dropoff_zone_id
    QUALIFY row_number() OVER (PARTITION BY pickup_zone_id ORDER BY count(*) DESC, dropoff_zone_id) = 1
),
links AS (
    SELECT zone_id AS one, main_destination_id AS other FROM strongest
    UNION SELECT main_destination_id, zone_id FROM strongest
),
reach AS (
    SELECT zone_id, zone_id AS reached FROM zones
    UNION
    SELECT zone_id, other FROM reach JOIN links ON one = reached
),
pickups AS (SELECT pickup_zone_id AS reached, count(*) AS trips FROM clean_trips GROUP BY ALL)
SELECT zone_id, main_destination_id, min(reached) AS catchment_id, CAST(count(*) AS INTEGER) AS catchment_zones,
       CAST(coalesce(sum(trips), 0) AS BIGINT) AS catchment_trips
FROM reach LEFT JOIN pickups USING (reached) LEFT JOIN strongest USING (zone_id)
GROUP BY ALL
