-- Every row of the three trip tables as text, tagged with its file.
SELECT CAST(COLUMNS(* EXCLUDE (file_year, file_month)) AS VARCHAR), 'yellow' AS cab_type, file_year, file_month
FROM yellow_trips
UNION ALL BY NAME
SELECT CAST(COLUMNS(* EXCLUDE (file_year, file_month)) AS VARCHAR), 'green' AS cab_type, file_year, file_month
FROM green_trips
UNION ALL BY NAME
SELECT CAST(COLUMNS(* EXCLUDE (file_year, file_month)) AS VARCHAR), 'fhv' AS cab_type, file_year, file_month
FROM fhv_trips
