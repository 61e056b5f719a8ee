SELECT date_trunc('hour', request_time) AS hour, city, zone_id,
       count(*) AS requests,
       count(*) FILTER (status = 'completed') AS completed_trips,
       count(*) FILTER (status = 'cancelled') AS cancellations,
       avg(surge_multiplier) FILTER (isfinite(surge_multiplier)) AS avg_surge,
       avg(fare_amount) FILTER (status = 'completed' AND isfinite(fare_amount)) AS avg_fare
FROM trips
GROUP BY ALL
