WITH reissued AS (SELECT file_year, file_month, count(*) AS new_rows FROM yellow_reissues GROUP BY ALL),
original AS (SELECT file_year, file_month, count(*) AS had FROM yellow_trips GROUP BY ALL),
common AS (
    SELECT file_year, file_month, count(*) AS kept
    FROM (SELECT * FROM yellow_trips INTERSECT ALL SELECT * FROM yellow_reissues)
    GROUP BY ALL
)
SELECT file_year, file_month, coalesce(had, 0) AS old_rows, new_rows, coalesce(kept, 0) AS unchanged_rows,
       old_rows - unchanged_rows AS removed_rows, new_rows - unchanged_rows AS added_rows
FROM reissued LEFT JOIN original USING (file_year, file_month) LEFT JOIN common USING (file_year, file_month)
