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
), forecast AS (
    SELECT latest.zone_id, step::INT AS step, latest.hour + to_hours(step) AS hour,
           coalesce(earlier.demand, latest.demand) AS yhat
    FROM (SELECT *, unnest(range(1, 25)) AS step FROM series WHERE place = n) latest
    LEFT JOIN series earlier
           ON earlier.zone_id = latest.zone_id AND earlier.place = latest.n + step - 168
)
SELECT 'hourly_zone_demand' AS export_name,
       count(DISTINCT (date_trunc('hour', request_time), city, zone_id)) AS row_count,
       count(*) AS control_total
FROM trips
UNION ALL
SELECT 'driver_utilization_summary', count(DISTINCT (driver_id, city)), count(*)
FROM trips WHERE status = 'completed' AND driver_id IS NOT NULL
UNION ALL
SELECT 'cancellation_summary',
       count(DISTINCT (zone_id, city, hour(request_time), dayofweek(request_time))),
       count(*) FILTER (status = 'cancelled')
FROM trips
UNION ALL
SELECT 'surge_summary', count(DISTINCT (city, zone_id, date_trunc('hour', start_time))), count(*)
FROM surge_events
UNION ALL
SELECT 'forecast_output', count(*), coalesce(sum(yhat), 0)::BIGINT FROM forecast
