SELECT * EXCLUDE (reject_reason) FROM graded_trips
