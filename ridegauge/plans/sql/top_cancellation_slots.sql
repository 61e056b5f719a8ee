WITH slots AS (
    SELECT zone_id, city, hour(request_time)::INT AS hour_of_day, dayofweek(request_time) AS weekday,
           count(*) AS total_requests, count(*) FILTER (status = 'cancelled') AS cancelled
    FROM trips GROUP BY ALL
)
SELECT zone_id, hour_of_day, total_requests, cancelled AS total_cancellations,
       round((100 * cancelled / total_requests)::DECIMAL(38, 10), 2)::DOUBLE AS cancel_rate_pct
FROM slots
ORDER BY cancel_rate_pct DESC, zone_id NULLS LAST, city NULLS LAST, hour_of_day, weekday
LIMIT 20
