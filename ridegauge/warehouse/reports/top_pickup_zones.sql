-- The five zones with the most completed pickups from seven days before :as_of on.
WITH recent AS (
    SELECT zone_id, city, count(*) AS pickups
    FROM trips
    WHERE status = 'completed'
      AND request_time >= timestamp_micros(unix_micros(:as_of) - 7 * 86400000000L)
    GROUP BY zone_id, city
)
SELECT zone_id, name AS zone_name, recent.city, pickups
FROM recent JOIN zones USING (zone_id)
ORDER BY pickups DESC, zone_id, city NULLS LAST
LIMIT 5
