WITH periods AS (
    SELECT *, driver_status_ts AS since,
           lead(driver_status_ts) OVER (PARTITION BY driver_id ORDER BY driver_status_ts) AS until
    FROM (SELECT DISTINCT * FROM drivers)
), hours AS (
    SELECT *, unnest(range(date_trunc('hour', since), until, INTERVAL 1 HOUR)) AS hour
    FROM periods WHERE current_status IN ('online', 'on_trip')
), pieces AS (
    SELECT *,
           (epoch_us(least(until, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(since, hour))) / 6e7
               AS length
    FROM hours
)
SELECT hour, city, zone_id, count(DISTINCT driver_id) AS active_drivers,
       sum(if(current_status = 'online', length, 0)) AS idle_minutes,
       sum(if(current_status = 'on_trip', length, 0)) AS busy_minutes,
       busy_minutes / sum(length) AS busy_share
FROM pieces
GROUP BY hour, city, zone_id
