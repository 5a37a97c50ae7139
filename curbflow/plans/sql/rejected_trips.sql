SELECT * FROM graded_trips WHERE reject_reason IS NOT NULL
