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
), paired AS (
    SELECT zone_id, hour, demand AS actual,
           coalesce(lag(demand, 168) OVER (PARTITION BY zone_id ORDER BY hour),
                    max(if(place = n - 24, demand, NULL)) OVER (PARTITION BY zone_id)) AS predicted
    FROM series
    QUALIFY n > 24 AND place > n - 24
)
SELECT *, avg(abs(actual - predicted)) OVER z AS mae,
       sqrt(avg((actual - predicted) ** 2) OVER z) AS rmse,
       100 * avg(abs(actual - predicted) / (actual + 1e-8)) OVER z AS mape
FROM paired
WINDOW z AS (PARTITION BY zone_id)
