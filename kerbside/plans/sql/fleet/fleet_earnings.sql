SELECT zone, time_of_day, count(*) AS trips, round(sum(EXACT(fare)), 2)::DOUBLE AS earnings
FROM trip_final_fare
GROUP BY ALL
