SELECT zone_id, city, hour(request_time)::INT AS hour_of_day,
       round(avg(fare_amount)::DECIMAL(38, 10), 2)::DOUBLE AS avg_fare,
       round(median(fare_amount)::DECIMAL(38, 10), 2)::DOUBLE AS median_fare,
       round(stddev_samp(fare_amount)::DECIMAL(38, 10), 2)::DOUBLE AS stddev_fare,
       min(fare_amount) AS min_fare,
       max(fare_amount) AS max_fare,
       round(avg(distance_km)::DECIMAL(38, 10), 2)::DOUBLE AS avg_distance_km,
       round(avg(fare_amount / distance_km)::DECIMAL(38, 10), 2)::DOUBLE AS avg_fare_per_km,
       avg(surge_multiplier) FILTER (isfinite(surge_multiplier)) AS avg_surge_multiplier
FROM trips
WHERE status = 'completed' AND isfinite(fare_amount) AND isfinite(distance_km)
  AND least(fare_amount, distance_km) > 0
GROUP BY ALL
