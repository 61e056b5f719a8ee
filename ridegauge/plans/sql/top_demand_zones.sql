WITH cell_hours AS (
    SELECT zone_id, city, date_trunc('hour', request_time) AS hour, h3_pickup, count(*) AS requests,
           avg(fare_amount) FILTER (status = 'completed' AND isfinite(fare_amount)) AS fare,
           avg(surge_multiplier) FILTER (isfinite(surge_multiplier)) AS surge
    FROM trips WHERE request_time >= '2024-02-03 00:00:00Z' GROUP BY ALL
)
SELECT zone_id, c.city, name AS zone_name, sum(requests)::BIGINT AS total_requests,
       rank() OVER (PARTITION BY c.city ORDER BY total_requests DESC)::INT AS demand_rank,
       avg(fare) AS avg_fare, avg(surge) AS avg_surge
FROM cell_hours c JOIN zones USING (zone_id)
GROUP BY zone_id, c.city, name
