WITH counted AS (
    SELECT event_id, zone_id, event_type,
           count(*) FILTER (start_time <= request_time AND request_time < end_time) AS requests,
           count(*) FILTER (start_time <= week_later AND week_later < end_time) AS baseline_requests
    FROM local_events
    LEFT JOIN (SELECT zone_id, request_time, request_time + to_hours(168) AS week_later FROM trips)
        USING (zone_id)
    GROUP BY ALL
)
SELECT *, 100 * (requests / nullif(baseline_requests, 0) - 1) AS uplift_pct
FROM counted
