WITH shapes AS (
    SELECT zone_id, if(json_valid(geom), geom, NULL)::JSON AS shape FROM zones
), polygons AS (
    SELECT zone_id, try_cast(shape -> 'coordinates' AS DOUBLE[][][]) AS rings
    FROM shapes WHERE (shape ->> 'type') = 'Polygon'
), rings AS (
    SELECT zone_id, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no FROM polygons
), edges AS (
    SELECT zone_id, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT zone_id, ring_no, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings)
), points AS (
    SELECT pickup_lon AS x, pickup_lat AS y FROM trips
    UNION
    SELECT dropoff_lon, dropoff_lat FROM trips
), enclosing AS (
    -- A ray going north crosses an enclosing ring an odd number of times.
    SELECT x, y, zone_id, ring_no
    FROM points JOIN edges ON least(x1, x2) <= x AND x < greatest(x1, x2)
    WHERE isfinite(y) AND y < y1 + (y2 - y1) * (x - x1) / (x2 - x1)
    GROUP BY ALL HAVING count(*) % 2 = 1
), placed AS (
    SELECT x, y, min(zone_id) AS zone_id
    FROM (SELECT x, y, zone_id FROM enclosing GROUP BY ALL HAVING max(ring_no) = 1)
    GROUP BY ALL
)
SELECT trip_id, pickup.zone_id AS pickup_zone_id, dropoff.zone_id AS dropoff_zone_id
FROM trips
LEFT JOIN placed pickup ON pickup.x = pickup_lon AND pickup.y = pickup_lat
LEFT JOIN placed dropoff ON dropoff.x = dropoff_lon AND dropoff.y = dropoff_lat
