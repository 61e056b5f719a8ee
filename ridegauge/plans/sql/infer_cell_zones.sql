SELECT h3_pickup AS cell, zone_id
FROM trips
WHERE h3_pickup IS NOT NULL AND zone_id IS NOT NULL
GROUP BY h3_pickup, zone_id
QUALIFY row_number() OVER (PARTITION BY h3_pickup ORDER BY count(*) DESC, zone_id) = 1
