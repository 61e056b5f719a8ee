SELECT *,
       EXISTS (
           SELECT 1 FROM local_events e
           WHERE e.zone_id = t.zone_id AND e.start_time < e.end_time
             AND e.start_time < t.hour + INTERVAL 1 HOUR AND e.end_time > t.hour
       )::INT AS is_event_hour
FROM (
    SELECT date_trunc('hour', request_time) AS hour, zone_id, count(*) AS requests
    FROM trips GROUP BY ALL
) t
