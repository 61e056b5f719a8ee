WITH counts AS (
    SELECT zone_id, date_trunc('hour', request_time) AS hour, count(*) AS requests
    FROM trips GROUP BY ALL
), hours AS (
    SELECT zone_id,
           unnest(generate_series(min(hour), (SELECT max(hour) FROM counts), INTERVAL 1 HOUR)) AS hour
    FROM counts WHERE zone_id IS NOT NULL GROUP BY zone_id
), misses AS (
    SELECT zone_id, hour, coalesce(requests, 0) AS demand,
           abs(demand - lag(demand, 168) OVER (PARTITION BY zone_id ORDER BY hour)) AS miss
    FROM hours LEFT JOIN counts USING (zone_id, hour)
    QUALIFY miss IS NOT NULL
)
SELECT hour(hour)::INT AS hour_of_day, avg(miss) AS mae
FROM misses
GROUP BY ALL
