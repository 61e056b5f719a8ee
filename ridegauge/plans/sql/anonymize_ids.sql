SELECT 'trips' AS table_name, trip_id, request_time AS event_time,
       left(sha256(rider_id), 16) AS rider_id, left(sha256(driver_id), 16) AS driver_id
FROM trips
UNION ALL
SELECT 'drivers', NULL, driver_status_ts, NULL, left(sha256(driver_id), 16)
FROM drivers
