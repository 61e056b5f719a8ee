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
), profile AS (
    SELECT city, dayofweek(hour)::INT AS weekday, hour(hour)::INT AS hour_of_day,
           count(*) AS zone_hours, sum(demand)::BIGINT AS demand, sum(supply)::BIGINT AS supply,
           count(*) FILTER (2 * demand > 3 * supply) AS shortage_hours
    FROM balance WHERE zone_id IS NOT NULL AND city IS NOT NULL GROUP BY ALL
)
SELECT *, demand / nullif(supply, 0) AS ratio,
       rank() OVER (PARTITION BY city ORDER BY demand - supply DESC)::INT AS gap_rank
FROM profile
