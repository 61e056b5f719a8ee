WITH rides AS (
    SELECT origin.name AS origin_zone, destination.name AS destination_zone,
           if(isfinite(distance_km), distance_km, NULL) AS km,
           if(isfinite(fare_amount), fare_amount, NULL) AS fare
    FROM trips
    JOIN zones origin ON origin.zone_id = trips.zone_id
    JOIN cell_zones ON cell = h3_dropoff
    JOIN zones destination ON destination.zone_id = cell_zones.zone_id
    WHERE status = 'completed'
)
SELECT origin_zone, destination_zone, count(*) AS trips,
       round(avg(km)::DECIMAL(38, 10), 2)::DOUBLE AS avg_km,
       round(avg(fare)::DECIMAL(38, 10), 2)::DOUBLE AS avg_fare
FROM rides
GROUP BY ALL
HAVING trips > 100
ORDER BY trips DESC, origin_zone, destination_zone
LIMIT 20
