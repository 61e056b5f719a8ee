WITH t AS (
    SELECT *, date_trunc('hour', request_time) AS hour, hour(request_time) AS hour_of_day,
           dayofweek(request_time) AS weekday
    FROM trips
)
SELECT 'mv_hourly_demand' AS view_name,
       count(DISTINCT (hour, city, zone_id, h3_pickup)) AS row_count
FROM t
UNION ALL
SELECT 'mv_hourly_supply', count(DISTINCT (date_trunc('hour', driver_status_ts), city, zone_id))
FROM drivers
UNION ALL
SELECT 'vw_hourly_demand_zone', count(DISTINCT (hour, city, zone_id)) FROM t
UNION ALL
SELECT 'vw_demand_supply_gap', count(DISTINCT (hour, city, zone_id)) FROM t
UNION ALL
SELECT 'vw_peak_hours_weekday', count(DISTINCT (weekday, hour_of_day, city)) FROM t
UNION ALL
SELECT 'vw_driver_utilization', count(DISTINCT (driver_id, city))
FROM t WHERE status = 'completed' AND driver_id IS NOT NULL
UNION ALL
SELECT 'vw_cancellation_rate', count(DISTINCT (zone_id, city, hour_of_day, weekday)) FROM t
UNION ALL
SELECT 'vw_surge_summary', count(DISTINCT (city, zone_id, date_trunc('hour', start_time)))
FROM surge_events
UNION ALL
SELECT 'vw_fare_analysis', count(DISTINCT (zone_id, city, hour_of_day))
FROM t
WHERE status = 'completed' AND isfinite(fare_amount + distance_km)
  AND least(fare_amount, distance_km) > 0
UNION ALL
SELECT 'vw_weather_demand', count(DISTINCT (city, time)) FROM weather
UNION ALL
SELECT 'vw_top_demand_zones', count(DISTINCT (zone_id, city))
FROM t WHERE request_time >= '2024-02-03 00:00:00Z' AND zone_id IN (SELECT zone_id FROM zones)
