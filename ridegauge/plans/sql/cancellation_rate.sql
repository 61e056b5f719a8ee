SELECT zone_id, city, hour(request_time)::INT AS hour_of_day, dayofweek(request_time)::INT AS weekday,
       count(*) AS total_requests,
       count(*) FILTER (status = 'cancelled') AS total_cancellations,
       round((100 * total_cancellations / count(*))::DECIMAL(38, 10), 2)::DOUBLE AS cancel_rate_pct,
       count(*) FILTER (cancelled_by = 'rider') / count(*) AS rider_cancel_share,
       count(*) FILTER (cancelled_by = 'driver') / count(*) AS driver_cancel_share
FROM trips LEFT JOIN (SELECT DISTINCT trip_id, cancelled_by FROM cancellations) USING (trip_id)
GROUP BY zone_id, city, hour_of_day, weekday
