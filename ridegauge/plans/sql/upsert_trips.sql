WITH current AS (
    SELECT * FROM (SELECT * FROM trips UNION ALL BY NAME SELECT * FROM trip_updates)
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY update_id DESC NULLS LAST) = 1
)
SELECT trip_id, request_time, pickup_ts, dropoff_ts,
       if(isfinite(pickup_lat), pickup_lat, NULL) AS pickup_lat,
       if(isfinite(pickup_lon), pickup_lon, NULL) AS pickup_lon,
       if(isfinite(dropoff_lat), dropoff_lat, NULL) AS dropoff_lat,
       if(isfinite(dropoff_lon), dropoff_lon, NULL) AS dropoff_lon,
       rider_id, driver_id,
       if(isfinite(distance_km), distance_km, NULL) AS distance_km,
       if(isfinite(duration_min), duration_min, NULL) AS duration_min,
       if(isfinite(fare_amount), fare_amount, NULL) AS fare_amount,
       payment_type,
       if(isfinite(surge_multiplier), surge_multiplier, NULL) AS surge_multiplier,
       status, city, zone_id, h3_pickup, h3_dropoff,
       update_id, strftime(request_time, '%Y_%m') AS month
FROM current
