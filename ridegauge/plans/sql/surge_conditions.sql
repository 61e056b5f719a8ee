WITH online AS (
    SELECT date_trunc('hour', driver_status_ts) AS hour, city, zone_id,
           count(DISTINCT driver_id) AS drivers
    FROM drivers WHERE current_status = 'online' GROUP BY ALL
), zone_hours AS (
    SELECT date_trunc('hour', request_time) AS hour, city, zone_id, count(*) AS demand,
           avg(surge_multiplier) FILTER (isfinite(surge_multiplier)) AS surge,
           count(*) FILTER (status = 'cancelled') AS cancelled,
           count(*) FILTER (status = 'cancelled' AND cancelled_by = 'driver') AS dropped
    FROM trips LEFT JOIN (SELECT DISTINCT trip_id, cancelled_by FROM cancellations) USING (trip_id)
    GROUP BY ALL
)
SELECT if(round(surge, 6) > 1.2, 1, 0) AS is_surge, hour(hour)::INT AS hour_of_day,
       count(*) AS zone_hours, sum(demand)::BIGINT AS requests, avg(demand / drivers) AS avg_ratio,
       100 * sum(cancelled) / sum(demand) AS cancel_rate_pct,
       sum(dropped) / nullif(sum(cancelled), 0) AS driver_cancelled_share
FROM zone_hours LEFT JOIN online USING (hour, city, zone_id)
GROUP BY ALL
