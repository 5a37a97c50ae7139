WITH senders AS (
    SELECT cab_type, file_year, file_month, coalesce(vendor_id, dispatching_base_num, '(none)') AS sender,
           count(*) AS row_count, count(reject_reason) AS rejected_rows,
           count(*) FILTER (reject_reason = 'bad_time') AS bad_time_rows
    FROM graded_trips
    GROUP BY ALL
)
SELECT *, rejected_rows / row_count AS reject_share, row_count >= 10 AND reject_share > 0.2 AS alert FROM senders
