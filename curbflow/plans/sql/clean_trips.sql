-- The silver table without its ids and load times.
SELECT * EXCLUDE (reissued) FROM clean_editions WHERE NOT reissued
