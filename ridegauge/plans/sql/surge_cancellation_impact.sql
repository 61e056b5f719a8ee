WITH pairs AS (
    SELECT zone_id, s.city, if(isfinite(multiplier), multiplier, NULL) AS surge_multiplier, status
    FROM surge_events s JOIN trips USING (zone_id)
    WHERE start_time <= request_time AND request_time <= end_time
)
SELECT zone_id, city, surge_multiplier, count(*) AS trips_during_surge,
       count(*) FILTER (status = 'cancelled') AS cancellations,
       round((100 * cancellations / count(*))::DECIMAL(38, 10), 2)::DOUBLE AS cancel_rate_pct
FROM pairs
GROUP BY zone_id, city, surge_multiplier
