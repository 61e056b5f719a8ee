SELECT dayofweek(request_time)::INT AS weekday, hour(request_time)::INT AS hour_of_day, city,
       count(*) AS total_requests
FROM trips
GROUP BY ALL
