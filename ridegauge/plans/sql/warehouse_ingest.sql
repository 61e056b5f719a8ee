WITH good_zones AS (
    SELECT DISTINCT * FROM zones
    WHERE (zone_id IS NULL OR name IS NULL OR city IS NULL OR length(zone_id) > 20
           OR length(name) > 100 OR length(city) > 50
          ) IS NOT TRUE
), good_trips AS (
    SELECT DISTINCT * FROM trips
    WHERE (trip_id IS NULL OR request_time IS NULL OR rider_id IS NULL
           OR status IS NULL
           OR status NOT IN ('completed', 'cancelled', 'no_driver')
           OR length(trip_id) > 36 OR length(rider_id) > 64
           OR length(driver_id) > 64 OR length(city) > 50
           OR length(payment_type) > 20 OR length(status) > 20
           OR length(zone_id) > 20 OR length(h3_pickup) > 20
           OR length(h3_dropoff) > 20
           OR zone_id NOT IN (SELECT zone_id FROM good_zones) AND zone_id IS NOT NULL
          ) IS NOT TRUE
), good_drivers AS (
    SELECT DISTINCT * FROM drivers
    WHERE (driver_id IS NULL OR driver_status_ts IS NULL OR current_status IS NULL
           OR current_status NOT IN ('online', 'offline', 'on_trip')
           OR length(driver_id) > 64 OR length(current_status) > 20
           OR length(city) > 50 OR length(zone_id) > 20
           OR zone_id NOT IN (SELECT zone_id FROM good_zones) AND zone_id IS NOT NULL
          ) IS NOT TRUE
), good_cancellations AS (
    SELECT DISTINCT * FROM cancellations
    WHERE (trip_id IS NULL OR cancel_time IS NULL OR cancelled_by IS NULL
           OR cancelled_by NOT IN ('rider', 'driver') OR length(trip_id) > 36
           OR length(cancelled_by) > 20 OR length(cancel_reason) > 100
           OR trip_id NOT IN (SELECT trip_id FROM good_trips)
          ) IS NOT TRUE
), good_surge_events AS (
    SELECT DISTINCT * FROM surge_events
    WHERE (surge_id IS NULL OR city IS NULL OR start_time IS NULL
           OR end_time IS NULL OR multiplier IS NULL OR length(city) > 50
           OR length(zone_id) > 20
           OR zone_id NOT IN (SELECT zone_id FROM good_zones) AND zone_id IS NOT NULL
          ) IS NOT TRUE
), good_weather AS (
    SELECT DISTINCT * FROM weather
    WHERE (city IS NULL OR time IS NULL OR length(city) > 50
           OR length(weather_desc) > 50
          ) IS NOT TRUE
), good_local_events AS (
    SELECT DISTINCT * FROM local_events
    WHERE (event_id IS NULL OR city IS NULL OR start_time IS NULL
           OR end_time IS NULL OR length(city) > 50 OR length(zone_id) > 20
           OR length(event_type) > 50 OR length(event_name) > 100
           OR zone_id NOT IN (SELECT zone_id FROM good_zones) AND zone_id IS NOT NULL
          ) IS NOT TRUE
), sizes (table_name, rows_read, different, loaded) AS (
    SELECT 'zones', count(*), count(DISTINCT t), (SELECT count(*) FROM good_zones)
    FROM zones t
    UNION ALL
    SELECT 'trips', count(*), count(DISTINCT t), (SELECT count(*) FROM good_trips)
    FROM trips t
    UNION ALL
    SELECT 'drivers', count(*), count(DISTINCT t), (SELECT count(*) FROM good_drivers)
    FROM drivers t
    UNION ALL
    SELECT 'cancellations', count(*), count(DISTINCT t), (SELECT count(*) FROM good_cancellations)
    FROM cancellations t
    UNION ALL
    SELECT 'surge_events', count(*), count(DISTINCT t), (SELECT count(*) FROM good_surge_events)
    FROM surge_events t
    UNION ALL
    SELECT 'weather', count(*), count(DISTINCT t), (SELECT count(*) FROM good_weather)
    FROM weather t
    UNION ALL
    SELECT 'local_events', count(*), count(DISTINCT t), (SELECT count(*) FROM good_local_events)
    FROM local_events t
)
SELECT table_name, rows_read, rows_read - different AS duplicates, different - loaded AS rejected,
       loaded
FROM sizes
