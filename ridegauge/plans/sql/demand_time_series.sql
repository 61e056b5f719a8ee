SELECT date_trunc('hour', request_time) AS hour, count(*) AS demand,
       isodow(request_time) > 5 AS is_weekend
FROM trips
GROUP BY ALL
