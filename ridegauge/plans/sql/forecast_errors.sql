WITH counts AS (
    SELECT zone_id, date_trunc('hour', request_time) AS hour, count(*) AS demand
    FROM trips GROUP BY ALL
), hours AS (
    SELECT zone_id,
           unnest(generate_series(min(hour), (SELECT max(hour) FROM counts), INTERVAL 1 HOUR)) AS hour
    FROM counts WHERE zone_id IS NOT NULL GROUP BY zone_id
), series AS (
    SELECT zone_id, hour, coalesce(demand, 0)::DOUBLE AS demand,
           row_number() OVER (PARTITION BY zone_id ORDER BY hour) AS place,
           count(*) OVER (PARTITION BY zone_id) AS n
    FROM hours LEFT JOIN counts USING (zone_id, hour)
), misses AS (
    SELECT zone_id, demand,
           abs(demand - lag(demand, 168) OVER (PARTITION BY zone_id ORDER BY hour)) AS miss
    FROM series
)
SELECT zone_id, count(*) AS scored_hours, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse,
       100 * avg(miss / (demand + 1e-8)) AS mape
FROM misses
WHERE miss IS NOT NULL
GROUP BY ROLLUP (zone_id)
