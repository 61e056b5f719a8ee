SELECT date_trunc('hour', driver_status_ts) AS hour, zone_id, city,
       count(DISTINCT driver_id) AS active_drivers,
       count(DISTINCT driver_id) FILTER (current_status = 'online') AS available_drivers
FROM drivers
WHERE current_status IN ('online', 'on_trip') AND zone_id IS NOT NULL AND city IS NOT NULL
GROUP BY ALL
