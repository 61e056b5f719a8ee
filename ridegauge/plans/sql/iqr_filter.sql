WITH fares AS (
    SELECT trip_id, request_time, status, zone_id, fare_amount,
           quantile_cont(fare_amount, 0.25) OVER () AS q1,
           quantile_cont(fare_amount, 0.75) OVER () AS q3
    FROM trips WHERE isfinite(fare_amount)
)
SELECT * EXCLUDE (q1, q3)
FROM fares
WHERE fare_amount BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
