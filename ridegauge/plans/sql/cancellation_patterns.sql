WITH known AS (
    SELECT *,
           if(cancel_reason NOT IN ('wait_too_long', 'price', 'wrong_pickup', 'changed_mind',
                                    'driver_unavailable'), 'other', cancel_reason) AS reason
    FROM (SELECT DISTINCT * FROM cancellations)
    JOIN (SELECT DISTINCT trip_id, city FROM trips) USING (trip_id)
)
SELECT city, cancelled_by, reason, count(*) AS cancellations,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS city_share,
       median(wait_time_sec::DOUBLE) AS median_wait_sec, avg(eta_at_request) AS avg_eta_sec
FROM known
GROUP BY city, cancelled_by, reason
