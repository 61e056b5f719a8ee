WITH online AS (
    SELECT date_trunc('hour', driver_status_ts) AS hour, city, zone_id,
           count(DISTINCT driver_id) AS drivers
    FROM drivers WHERE current_status = 'online' GROUP BY ALL
), requested AS (
    SELECT date_trunc('hour', request_time) AS hour, zone_id, city, count(*) AS demand,
           count(*) FILTER (status = 'completed') AS completed,
           count(*) FILTER (status = 'cancelled') AS cancelled,
           avg(surge_multiplier) FILTER (isfinite(surge_multiplier)) AS avg_surge
    FROM trips WHERE zone_id IS NOT NULL AND city IS NOT NULL GROUP BY ALL
), balance AS (
    SELECT requested.*, coalesce(drivers, 0) AS available_drivers,
           demand - available_drivers AS gap, demand / drivers AS ratio
    FROM requested LEFT JOIN online USING (hour, city, zone_id)
), scored AS (
    SELECT *,
           CASE WHEN count(*) OVER z = 1 THEN NULL
                WHEN min(gap) OVER z = max(gap) OVER z THEN 0
                ELSE (gap - avg(gap) OVER z) / stddev_samp(gap) OVER z END AS gap_zscore
    FROM balance WINDOW z AS (PARTITION BY zone_id)
)
SELECT *, if(ratio > 1.5 OR gap_zscore > 1.5 + 1e-10, 1, 0) AS is_significant_shortage
FROM scored
