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
SELECT hour, city, zone_id, demand, supply, gap, ratio AS demand_supply_ratio
FROM balance
