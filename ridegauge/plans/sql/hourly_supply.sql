SELECT date_trunc('hour', driver_status_ts) AS hour, city, zone_id,
       count(DISTINCT driver_id) FILTER (current_status IN ('online', 'on_trip')) AS active_drivers,
       count(DISTINCT driver_id) FILTER (current_status = 'online') AS available_drivers
FROM drivers
GROUP BY ALL
