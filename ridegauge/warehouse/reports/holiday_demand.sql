-- Daily demand and surge per city, marked as holiday on the dates in :holidays.
SELECT request_date, city, count(*) AS total_requests, avg(surge) AS avg_surge,
       if(array_contains(:holidays, request_date), 'holiday', 'regular') AS day_type
FROM (SELECT *, finite(surge_multiplier) AS surge FROM trips)
GROUP BY request_date, city
