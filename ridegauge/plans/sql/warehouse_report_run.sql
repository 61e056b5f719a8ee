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
), zone_hours AS (
    SELECT city, zone_id, date_trunc('hour', request_time) AS hour, count(*) AS demand
    FROM good_trips WHERE zone_id IS NOT NULL GROUP BY ALL
), supply AS (
    SELECT city, zone_id, date_trunc('hour', driver_status_ts) AS hour,
           count(DISTINCT driver_id) AS online
    FROM good_drivers WHERE current_status = 'online' GROUP BY ALL
), days AS (
    SELECT city, request_time::DATE AS request_date, count(*) AS requests,
           count(*) FILTER (status = 'completed') AS completed,
           coalesce(sum(fare_amount) FILTER (status = 'completed' AND isfinite(fare_amount)), 0)
               AS revenue,
           count(*) FILTER (cancelled_by = 'rider') AS rider_cancellations,
           count(*) FILTER (cancelled_by = 'driver') AS driver_cancellations
    FROM good_trips LEFT JOIN good_cancellations USING (trip_id)
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM zone_hours h LEFT JOIN supply USING (city, zone_id, hour)
        WHERE h.city = d.city AND h.hour::DATE = d.request_date
          AND demand > 1.5 * coalesce(online, 0)) AS shortage_hours,
       (SELECT count(*) FROM good_surge_events s
        WHERE s.city = d.city AND s.start_time::DATE = d.request_date) AS surge_periods
FROM days d
