WITH totals AS (
    SELECT driver_id, city, count(*) AS trips_completed,
           sum(duration_min) FILTER (isfinite(duration_min)) AS driven,
           sum(fare_amount) FILTER (isfinite(fare_amount)) AS earned,
           (epoch_us(max(dropoff_ts)) - epoch_us(min(pickup_ts))) / 6e7 AS span
    FROM trips WHERE status = 'completed' AND driver_id IS NOT NULL GROUP BY ALL
)
SELECT city, count(*) AS total_drivers, avg(trips_completed) AS avg_trips_per_driver,
       avg(round((100 * driven / nullif(span, 0))::DECIMAL(38, 10), 1)::DOUBLE)
           AS avg_utilization_pct,
       avg(earned) AS avg_earnings
FROM totals
GROUP BY city
