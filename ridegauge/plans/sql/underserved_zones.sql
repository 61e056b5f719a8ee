WITH counted AS (
    SELECT zone_id, city,
           (SELECT count(*) FROM trips t WHERE t.zone_id = z.zone_id) AS requests,
           (SELECT count(*) FROM trips t WHERE t.zone_id = z.zone_id AND status = 'no_driver')
               AS unserved,
           (SELECT count(DISTINCT (driver_id, date_trunc('hour', driver_status_ts)))
            FROM drivers d WHERE d.zone_id = z.zone_id AND current_status = 'online') AS hours,
           (SELECT median((epoch_us(pickup_ts) - epoch_us(request_time)) / 60e6)
            FROM trips t
            WHERE t.zone_id = z.zone_id AND status = 'completed' AND pickup_ts >= request_time)
               AS median_wait_min
    FROM zones z
)
SELECT zone_id, city, requests, unserved, unserved / nullif(requests, 0) AS unserved_share,
       hours AS available_driver_hours, median_wait_min,
       (unserved * sum(requests) OVER c > sum(unserved) OVER c * requests
        AND hours * sum(requests) OVER c < sum(hours) OVER c * requests)::INT AS is_underserved
FROM counted
WINDOW c AS (PARTITION BY city)
