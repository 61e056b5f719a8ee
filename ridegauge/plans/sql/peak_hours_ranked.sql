WITH totals AS (
    SELECT dayofweek(request_time)::INT AS weekday, hour(request_time)::INT AS hour_of_day, city,
           count(*) AS total_requests
    FROM trips
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY weekday, city ORDER BY total_requests DESC)::INT AS demand_rank
FROM totals
