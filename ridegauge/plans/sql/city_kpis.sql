SELECT city, request_time::DATE AS request_date, count(*) AS requests,
       count(*) FILTER (status = 'completed') AS completed,
       count(*) FILTER (status = 'cancelled') AS cancelled,
       100 * cancelled / requests AS cancel_rate_pct,
       sum(if(status = 'completed' AND isfinite(fare_amount), fare_amount, 0)) AS revenue
FROM trips
GROUP BY city, request_date
