WITH counts AS (
    SELECT replace(kind, 'h3_', '') AS kind, city, cell, count(*) AS trips
    FROM trips UNPIVOT (cell FOR kind IN (h3_pickup, h3_dropoff))
    WHERE status = 'completed' GROUP BY ALL
)
SELECT *, trips / avg(trips) OVER alike AS demand_multiple,
       rank() OVER (alike ORDER BY trips DESC)::INT AS demand_rank
FROM counts
WINDOW alike AS (PARTITION BY kind, city)
QUALIFY demand_rank <= 10
