WITH counts AS (
    SELECT city, date_trunc('hour', request_time) AS hour, count(*) AS requests
    FROM trips GROUP BY ALL
), hours AS (
    SELECT city,
           unnest(generate_series(min(hour), (SELECT max(hour) FROM counts), INTERVAL 1 HOUR)) AS hour
    FROM counts WHERE city IS NOT NULL GROUP BY city
), misses AS (
    SELECT city, hour, coalesce(requests, 0) AS demand,
           abs(demand - lag(demand, 168) OVER (PARTITION BY city ORDER BY hour)) AS miss
    FROM hours LEFT JOIN counts USING (city, hour)
    QUALIFY miss IS NOT NULL
)
SELECT city, 100 * avg(miss / (demand + 1e-8)) AS mape
FROM misses
GROUP BY ALL
