WITH fares AS (
    SELECT payment_type, city, if(isfinite(fare_amount), fare_amount, NULL) AS fare
    FROM trips WHERE status = 'completed'
)
SELECT payment_type, city, count(*) AS trips,
       round(sum(fare)::DECIMAL(38, 10), 2)::DOUBLE AS total_revenue,
       round(avg(fare)::DECIMAL(38, 10), 2)::DOUBLE AS avg_fare
FROM fares
GROUP BY ALL
