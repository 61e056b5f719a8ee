WITH reports AS (
    SELECT DISTINCT driver_id, driver_status_ts AS ts, current_status,
           (current_status IN ('online', 'on_trip')) IS TRUE AS active
    FROM drivers
), periods AS (
    SELECT *, lead(ts) OVER in_order AS until, count(*) FILTER (NOT active) OVER in_order AS breaks
    FROM reports WINDOW in_order AS (PARTITION BY driver_id ORDER BY ts)
)
SELECT driver_id, min(ts) AS started_at, max(coalesce(until, ts)) AS ended_at,
       bool_or(until IS NULL) AS is_open,
       (epoch_us(ended_at) - epoch_us(started_at)) / 6e7 AS shift_minutes,
       coalesce(sum(epoch_us(until) - epoch_us(ts)) FILTER (current_status = 'on_trip'), 0) / 6e7
           AS busy_minutes,
       100 * busy_minutes / nullif(shift_minutes, 0) AS utilization_pct
FROM periods
WHERE active
GROUP BY driver_id, breaks
