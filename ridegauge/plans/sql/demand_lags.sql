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
)
SELECT zone_id, hour, demand, lag(demand, 1) OVER z AS demand_lag1,
       lag(demand, 24) OVER z AS demand_lag24, lag(demand, 168) OVER z AS demand_lag168
FROM series
WINDOW z AS (PARTITION BY zone_id ORDER BY hour)
