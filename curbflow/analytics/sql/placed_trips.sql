-- Clean trips with the borough and name of both zones.
SELECT t.*, coalesce(p.borough, 'Unknown') AS pickup_borough, p.zone_name AS pickup_zone_name,
       coalesce(d.borough, 'Unknown') AS dropoff_borough, d.zone_name AS dropoff_zone_name
FROM dated_trips t
LEFT JOIN zone_lookup p ON p.locationid = t.pickup_zone_id
LEFT JOIN zone_lookup d ON d.locationid = t.dropoff_zone_id
