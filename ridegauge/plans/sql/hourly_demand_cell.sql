SELECT date_trunc('hour', request_time) AS hour, city, zone_id, h3_pickup AS h3_index,
       count(*) AS requests,
       count(*) FILTER (status = 'completed') AS completed,
       count(*) FILTER (status = 'cancelled') AS cancelled,
       count(*) FILTER (status = 'no_driver') AS no_driver,
       avg(surge_multiplier) FILTER (isfinite(surge_multiplier)) AS avg_surge,
       avg(fare_amount) FILTER (status = 'completed' AND isfinite(fare_amount)) AS avg_fare,
       avg(duration_min) FILTER (status = 'completed' AND isfinite(duration_min)) AS avg_duration,
       avg(distance_km) FILTER (status = 'completed' AND isfinite(distance_km)) AS avg_distance
FROM trips
GROUP BY ALL
