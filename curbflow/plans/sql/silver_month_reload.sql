SELECT * EXCLUDE (reissued)
FROM clean_editions
WHERE reissued OR cab_type <> 'yellow'
   OR file_year * 100 + file_month NOT IN (SELECT file_year * 100 + file_month FROM yellow_reissues)
