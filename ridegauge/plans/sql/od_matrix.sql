WITH flows AS (
    SELECT t.zone_id AS origin_zone_id, c.zone_id AS destination_zone_id, count(*) AS trips,
           avg(duration_min) FILTER (isfinite(duration_min)) AS avg_duration_min
    FROM trips t LEFT JOIN cell_zones c ON cell = h3_dropoff
    WHERE status = 'completed' GROUP BY ALL
)
SELECT origin_zone_id, destination_zone_id, trips,
       trips / sum(trips) OVER (PARTITION BY origin_zone_id) AS origin_share, avg_duration_min
FROM flows
