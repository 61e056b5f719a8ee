-- Completed trips and their revenue per payment type and city.
SELECT payment_type, city, count(*) AS trips,
       two_decimals(sum(fare)) AS total_revenue, two_decimals(avg(fare)) AS avg_fare
FROM (SELECT *, finite(fare_amount) AS fare FROM trips WHERE status = 'completed')
GROUP BY payment_type, city
