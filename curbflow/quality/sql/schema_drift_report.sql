WITH files AS (
    SELECT split_part(file_name, '_', 1) AS cab_type, try_cast(file_name[-15:-12] AS INTEGER) AS file_year,
           try_cast(file_name[-10:-9] AS INTEGER) AS file_month, footer,
           row_number() OVER (PARTITION BY split_part(file_name, '_', 1) ORDER BY file_name) AS edition
    FROM trip_files
    WHERE footer IS NOT NULL
      AND regexp_full_match(file_name, '(yellow|green|fhv)_tripdata_\d{4}-(0[1-9]|1[0-2])\.parquet')
),
entries AS (
    SELECT cab_type, edition, replace(lower(entry.col_name), ' ', '_') AS column_name, entry.col_name, entry.col_type
    FROM (SELECT *, unnest(footer) AS entry, generate_subscripts(footer, 1) AS place FROM files)
    WHERE entry.col_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cab_type, edition, column_name ORDER BY place) = 1
),
compared AS (
    SELECT cab_type, edition, column_name,
           CASE WHEN o.col_name IS NULL THEN 'added' WHEN n.col_name IS NULL THEN 'dropped'
                WHEN o.col_type IS DISTINCT FROM n.col_type THEN 'retyped'
                WHEN o.col_name <> n.col_name THEN 'respelled' END AS change_type,
           o.col_name AS old_name, o.col_type AS old_type, n.col_name AS new_name, n.col_type AS new_type
    FROM entries n
    FULL JOIN (SELECT * REPLACE (edition + 1 AS edition) FROM entries) o USING (cab_type, edition, column_name)
)
SELECT cab_type, file_year, file_month, column_name, change_type, old_name, old_type, new_name, new_type
FROM compared JOIN files USING (cab_type, edition)
WHERE edition > 1 AND change_type IS NOT NULL
