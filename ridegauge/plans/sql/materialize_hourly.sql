SELECT 'mv_hourly_demand' AS snapshot, count(*) AS row_count, max(hour) AS last_hour
FROM (SELECT DISTINCT date_trunc('hour', request_time) AS hour, city, zone_id, h3_pickup FROM trips)
UNION ALL
SELECT 'mv_hourly_supply', count(*), max(hour)
FROM (SELECT DISTINCT date_trunc('hour', driver_status_ts) AS hour, city, zone_id FROM drivers)
