WITH online AS (
    SELECT date_trunc('hour', driver_status_ts) AS hour, city, zone_id,
           count(DISTINCT driver_id) AS drivers
    FROM drivers WHERE current_status = 'online' GROUP BY ALL
), requested AS (
    SELECT date_trunc('hour', request_time) AS hour, city, zone_id, count(*) AS demand
    FROM trips GROUP BY ALL
), balance AS (
    SELECT hour, city, zone_id, demand, coalesce(drivers, 0) AS supply, demand - supply AS gap,
           demand / drivers AS ratio
    FROM requested LEFT JOIN online USING (hour, city, zone_id)
)
SELECT zone_id, strftime(hour, '%Y-%m-%d %H:00') AS hour_str, city, demand,
       supply AS available_drivers, gap, ratio,
       CASE WHEN count(*) OVER z = 1 THEN NULL
            WHEN min(gap) OVER z = max(gap) OVER z THEN 0
            ELSE (gap - avg(gap) OVER z) / stddev_samp(gap) OVER z END AS gap_zscore
FROM balance
WHERE zone_id IS NOT NULL AND city IS NOT NULL
WINDOW z AS (PARTITION BY zone_id)
