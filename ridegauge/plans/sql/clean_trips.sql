WITH normalized AS (
    SELECT DISTINCT
       trip_id, request_time, pickup_ts, dropoff_ts,
       if(isfinite(pickup_lat), pickup_lat, NULL) AS pickup_lat,
       if(isfinite(pickup_lon), pickup_lon, NULL) AS pickup_lon,
       if(isfinite(dropoff_lat), dropoff_lat, NULL) AS dropoff_lat,
       if(isfinite(dropoff_lon), dropoff_lon, NULL) AS dropoff_lon,
       rider_id, driver_id,
       if(isfinite(distance_km), distance_km, NULL) AS distance_km,
       if(isfinite(duration_min), duration_min, NULL) AS duration_min,
       if(isfinite(fare_amount), fare_amount, NULL) AS fare_amount,
       nullif(lower(trim(payment_type, ' ')), '') AS payment_type,
       if(isfinite(surge_multiplier), surge_multiplier, NULL) AS surge_multiplier,
       lower(trim(status, ' ')) AS status, city, zone_id, h3_pickup, h3_dropoff
    FROM trips
)
SELECT * FROM normalized
WHERE rider_id IS NOT NULL
  AND lower(trim(status, ' ')) IN ('completed', 'cancelled', 'no_driver')
  AND (abs(pickup_lat) > 90 OR abs(dropoff_lat) > 90
       OR abs(pickup_lon) > 180 OR abs(dropoff_lon) > 180
       OR distance_km < 0 OR duration_min < 0 OR fare_amount < 0
       OR request_time > pickup_ts OR pickup_ts > dropoff_ts OR request_time > dropoff_ts
      ) IS NOT TRUE
