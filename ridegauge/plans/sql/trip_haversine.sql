WITH angles AS (
    SELECT trip_id,
           radians(if(isfinite(pickup_lat), pickup_lat, NULL)) AS a,
           radians(if(isfinite(dropoff_lat), dropoff_lat, NULL)) AS b,
           radians(if(isfinite(dropoff_lon - pickup_lon), dropoff_lon - pickup_lon, NULL)) AS turn
    FROM trips
)
SELECT trip_id,
       6371.0 * atan2(
           sqrt((cos(b) * sin(turn)) ** 2 + (cos(a) * sin(b) - sin(a) * cos(b) * cos(turn)) ** 2),
           sin(a) * sin(b) + cos(a) * cos(b) * cos(turn)
       ) AS haversine_km
FROM angles
