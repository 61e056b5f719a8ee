SELECT trip_id,
       (epoch_us(pickup_ts) - epoch_us(request_time)) / 6e7 AS wait_time_min,
       (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 6e7 AS duration_min
FROM trips
