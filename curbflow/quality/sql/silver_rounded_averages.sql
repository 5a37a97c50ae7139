SELECT cab_type, round_even(avg(trip_distance), 0) AS avg_distance, round_even(avg(fare_amount), 0) AS avg_fare,
       round_even(sum(round(trip_duration_min * 60)) / (60 * count(*)), 0) AS avg_duration
FROM clean_trips
GROUP BY ALL
