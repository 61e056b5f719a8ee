WITH weekly AS (
    SELECT zone_id, date_trunc('week', request_time)::DATE AS week_start,
           if(isfinite(surge_multiplier) AND surge_multiplier > 1.2, 1, 0) AS is_surge,
           count(*) AS trips, avg(fare_amount) AS avg_fare,
           sum(fare_amount) / sum(distance_km) AS fare_per_km
    FROM trips
    WHERE status = 'completed' AND isfinite(fare_amount) AND isfinite(distance_km)
      AND least(fare_amount, distance_km) > 0
    GROUP BY ALL
)
SELECT w.*, earlier.fare_per_km AS previous_fare_per_km
FROM weekly w
LEFT JOIN weekly earlier
       ON earlier.zone_id IS NOT DISTINCT FROM w.zone_id
      AND earlier.is_surge = w.is_surge AND earlier.week_start = w.week_start - 7
