SELECT trip_id, strftime(request_time, '%H:00') AS hour_label, pickup_lat, pickup_lon,
       if(isfinite(surge_multiplier), surge_multiplier, NULL) AS surge_multiplier
FROM trips
WHERE status = 'completed' AND isfinite(pickup_lat) AND isfinite(pickup_lon)
ORDER BY request_time, trip_id
LIMIT 30000
