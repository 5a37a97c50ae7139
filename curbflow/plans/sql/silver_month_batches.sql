WITH months AS (
    SELECT CAST(2022 + n // 12 AS INTEGER) AS file_year, CAST(1 + n % 12 AS INTEGER) AS file_month FROM range(36) r(n)
),
bronze AS (SELECT file_year, file_month, count(*) AS raw FROM source_trips GROUP BY ALL),
silver AS (SELECT file_year, file_month, count(*) AS clean FROM clean_trips WHERE file_year > 2022 GROUP BY ALL)
SELECT file_year, file_month,
       CASE WHEN file_year = 2022 THEN 'not_requested' WHEN raw IS NULL THEN 'skipped' ELSE 'written' END AS status,
       coalesce(raw, 0) AS bronze_rows, coalesce(clean, 0) AS silver_rows
FROM months LEFT JOIN bronze USING (file_year, file_month) LEFT JOIN silver USING (file_year, file_month)
