WITH violations AS (
    SELECT 'value_rules' AS check_name, * FROM check_value_rules
    UNION ALL BY NAME SELECT 'zone_range' AS check_name, * FROM check_zone_range
    UNION ALL BY NAME SELECT 'duplicate_keys' AS check_name, * FROM check_duplicate_keys
)
SELECT check_name,
       CAST(row_number() OVER (PARTITION BY check_name ORDER BY pickup_at, dropoff_at, cab_type, pickup_zone_id)
            AS INTEGER) AS sample_no,
       cab_type, pickup_at, dropoff_at, pickup_zone_id
FROM violations
QUALIFY sample_no <= 50
