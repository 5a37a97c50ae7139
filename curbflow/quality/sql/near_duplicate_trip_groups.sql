-- By brute force: every link, and everything that each trip reaches through them.
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (ORDER BY pickup_at, dropoff_at, cab_type, pickup_zone_id, file_year, file_month) AS id
    FROM clean_trips
),
links AS (
    SELECT a.id, b.id AS partner
    FROM numbered a JOIN numbered b USING (cab_type, pickup_zone_id, dropoff_zone_id)
    WHERE a.id <> b.id
      AND abs(epoch_us(a.pickup_at) - epoch_us(b.pickup_at)) <= 15000000
      AND abs(epoch_us(a.dropoff_at) - epoch_us(b.dropoff_at)) <= 15000000
),
reach AS (
    SELECT id, partner FROM links
    UNION
    SELECT reach.id, links.partner FROM reach JOIN links ON links.id = reach.partner
),
members AS (SELECT id, min(partner) AS leader FROM reach GROUP BY id)
SELECT cab_type, pickup_zone_id, dropoff_zone_id, min(pickup_at) AS first_pickup_at,
       arg_min(dropoff_at, id) AS first_dropoff_at, max(pickup_at) AS last_pickup_at, count(*) AS trip_count
FROM numbered JOIN members USING (id)
GROUP BY leader, cab_type, pickup_zone_id, dropoff_zone_id
