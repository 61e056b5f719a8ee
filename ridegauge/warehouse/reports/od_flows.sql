-- The twenty busiest flows between named zones, among those with over 100 trips. Trips are summed
-- per dropoff cell first, so the lookup grows with the map and not with the trips.
WITH to_cells AS (
    SELECT zone_id, h3_dropoff, count(*) AS rides, sum(km) AS km, count(km) AS with_km,
           sum(fare) AS fare, count(fare) AS with_fare
    FROM (SELECT *, finite(distance_km) AS km, finite(fare_amount) AS fare FROM trips)
    WHERE status = 'completed'
    GROUP BY zone_id, h3_dropoff
), flows AS (
    SELECT origin.name AS origin_zone, destination.name AS destination_zone, sum(rides) AS trips,
           try_divide(sum(km), sum(with_km)) AS km, try_divide(sum(fare), sum(with_fare)) AS fare
    FROM (SELECT *, h3_dropoff_to_zone_id(h3_dropoff) AS dropoff_zone_id FROM to_cells) AS ends
    JOIN zones AS origin ON origin.zone_id = ends.zone_id
    JOIN zones AS destination ON destination.zone_id = ends.dropoff_zone_id
    GROUP BY origin.name, destination.name
)
SELECT origin_zone, destination_zone, trips, two_decimals(km) AS avg_km,
       two_decimals(fare) AS avg_fare
FROM flows
WHERE trips > 100
ORDER BY trips DESC, origin_zone, destination_zone
LIMIT 20
