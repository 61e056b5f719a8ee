-- Requests per hour and zone.
SELECT hour, zone_id, sum(requests) AS requests
FROM mv_hourly_demand
GROUP BY hour, zone_id
