WITH totals AS (
    SELECT driver_id, city, count(*) AS trips_completed,
           sum(duration_min) FILTER (isfinite(duration_min)) AS driven,
           sum(fare_amount) FILTER (isfinite(fare_amount)) AS earned,
           (epoch_us(max(dropoff_ts)) - epoch_us(min(pickup_ts))) / 6e7 AS span
    FROM trips WHERE status = 'completed' AND driver_id IS NOT NULL GROUP BY ALL
)
SELECT driver_id, city, trips_completed, driven AS total_drive_minutes, earned AS total_earnings,
       round((earned / trips_completed)::DECIMAL(38, 10), 2)::DOUBLE AS avg_fare_per_trip,
       span AS total_shift_minutes,
       round((100 * driven / nullif(span, 0))::DECIMAL(38, 10), 1)::DOUBLE AS utilization_pct
FROM totals
