WITH counted AS (
    SELECT 'zones' AS table_name, count(*) - count(DISTINCT zone_id) AS primary_key,
           count(*) FILTER (zone_id IS NULL OR name IS NULL OR city IS NULL) AS not_null,
           0 AS allowed_values,
           0 AS foreign_key,
           count(*) FILTER (length(zone_id) > 20 OR length(name) > 100 OR length(city) > 50) AS max_length
    FROM zones
    UNION ALL
    SELECT 'trips' AS table_name, count(*) - count(DISTINCT trip_id) AS primary_key,
           count(*) FILTER (trip_id IS NULL OR request_time IS NULL OR rider_id IS NULL
                            OR status IS NULL) AS not_null,
           count(*) FILTER (status NOT IN ('completed', 'cancelled', 'no_driver')) AS allowed_values,
           count(*) FILTER (zone_id NOT IN (SELECT zone_id FROM zones) AND zone_id IS NOT NULL)
               AS foreign_key,
           count(*) FILTER (length(trip_id) > 36 OR length(rider_id) > 64 OR length(driver_id) > 64
                            OR length(city) > 50 OR length(payment_type) > 20 OR length(status) > 20
                            OR length(zone_id) > 20 OR length(h3_pickup) > 20
                            OR length(h3_dropoff) > 20) AS max_length
    FROM trips
    UNION ALL
    SELECT 'drivers' AS table_name, count(*) - count(DISTINCT (driver_id, driver_status_ts)) AS primary_key,
           count(*) FILTER (driver_id IS NULL OR driver_status_ts IS NULL OR current_status IS NULL) AS not_null,
           count(*) FILTER (current_status NOT IN ('online', 'offline', 'on_trip')) AS allowed_values,
           count(*) FILTER (zone_id NOT IN (SELECT zone_id FROM zones) AND zone_id IS NOT NULL)
               AS foreign_key,
           count(*) FILTER (length(driver_id) > 64 OR length(current_status) > 20
                            OR length(city) > 50 OR length(zone_id) > 20) AS max_length
    FROM drivers
    UNION ALL
    SELECT 'cancellations' AS table_name, count(*) - count(DISTINCT trip_id) AS primary_key,
           count(*) FILTER (trip_id IS NULL OR cancel_time IS NULL OR cancelled_by IS NULL) AS not_null,
           count(*) FILTER (cancelled_by NOT IN ('rider', 'driver')) AS allowed_values,
           count(*) FILTER (trip_id NOT IN (SELECT trip_id FROM trips))
               AS foreign_key,
           count(*) FILTER (length(trip_id) > 36 OR length(cancelled_by) > 20
                            OR length(cancel_reason) > 100) AS max_length
    FROM cancellations
    UNION ALL
    SELECT 'surge_events' AS table_name, count(*) - count(DISTINCT surge_id) AS primary_key,
           count(*) FILTER (surge_id IS NULL OR city IS NULL OR start_time IS NULL
                            OR end_time IS NULL OR multiplier IS NULL) AS not_null,
           0 AS allowed_values,
           count(*) FILTER (zone_id NOT IN (SELECT zone_id FROM zones) AND zone_id IS NOT NULL)
               AS foreign_key,
           count(*) FILTER (length(city) > 50 OR length(zone_id) > 20) AS max_length
    FROM surge_events
    UNION ALL
    SELECT 'weather' AS table_name, count(*) - count(DISTINCT (city, time)) AS primary_key,
           count(*) FILTER (city IS NULL OR time IS NULL) AS not_null,
           0 AS allowed_values,
           0 AS foreign_key,
           count(*) FILTER (length(city) > 50 OR length(weather_desc) > 50) AS max_length
    FROM weather
    UNION ALL
    SELECT 'local_events' AS table_name, count(*) - count(DISTINCT event_id) AS primary_key,
           count(*) FILTER (event_id IS NULL OR city IS NULL OR start_time IS NULL
                            OR end_time IS NULL) AS not_null,
           0 AS allowed_values,
           count(*) FILTER (zone_id NOT IN (SELECT zone_id FROM zones) AND zone_id IS NOT NULL)
               AS foreign_key,
           count(*) FILTER (length(city) > 50 OR length(zone_id) > 20 OR length(event_type) > 50
                            OR length(event_name) > 100) AS max_length
    FROM local_events
)
SELECT * FROM counted
UNPIVOT (violations FOR rule IN (primary_key, not_null, allowed_values, foreign_key, max_length))
