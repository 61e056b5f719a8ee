SELECT date_trunc('hour', request_time) AS hour, h3_pickup, city, count(*) AS demand,
       count(*) FILTER (status = 'completed') AS completed,
       count(*) FILTER (status = 'cancelled') AS cancelled,
       avg(surge_multiplier) FILTER (isfinite(surge_multiplier)) AS avg_surge
FROM trips
WHERE h3_pickup IS NOT NULL AND city IS NOT NULL
GROUP BY ALL
