-- The cancellation rate of trips requested during surge periods, per zone and multiplier.
-- The hours wholly within a period are counted from the demand snapshot. Single trips are needed
-- only in its first and last hour, so a long period meets no more of them than a short one.
WITH periods AS (
    SELECT zone_id, city, finite(multiplier) AS surge_multiplier, start_time, end_time,
           hour_number(start_time) AS first_hour, hour_number(end_time) AS last_hour
    FROM surge_events
    WHERE start_time <= end_time
), zone_hours AS (
    SELECT zone_id, slot, floor(slot / 168) AS week, sum(requests) AS trips,
           sum(cancelled) AS cancelled
    FROM (SELECT *, hour_number(hour) AS slot FROM mv_hourly_demand)
    GROUP BY zone_id, slot
), counted AS (
    SELECT zone_id, city, surge_multiplier, trips, cancelled
    FROM (SELECT *, explode(sequence(floor(first_hour / 168), floor(last_hour / 168))) AS week
          FROM periods)
    JOIN zone_hours USING (zone_id, week)
    WHERE first_hour < slot AND slot < last_hour
    UNION ALL
    SELECT zone_id, city, surge_multiplier, 1, if(status = 'cancelled', 1, 0)
    FROM (SELECT *, explode(array_distinct(array(first_hour, last_hour))) AS slot FROM periods)
    JOIN (SELECT zone_id, request_time, status, hour_number(request_time) AS slot FROM trips)
         USING (zone_id, slot)
    WHERE request_time BETWEEN start_time AND end_time
)
SELECT *, two_decimals(100D * cancellations / trips_during_surge) AS cancel_rate_pct
FROM (
    SELECT zone_id, city, surge_multiplier, sum(trips) AS trips_during_surge,
           sum(cancelled) AS cancellations
    FROM counted
    GROUP BY zone_id, city, surge_multiplier
)
