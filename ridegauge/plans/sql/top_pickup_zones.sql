SELECT zone_id, name AS zone_name, trips.city, count(*) AS pickups
FROM trips JOIN zones USING (zone_id)
WHERE status = 'completed' AND request_time >= '2024-02-26 00:00:00Z'
GROUP BY ALL
ORDER BY pickups DESC, zone_id, trips.city NULLS LAST
LIMIT 5
