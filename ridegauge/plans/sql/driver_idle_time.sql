WITH rides AS (
    SELECT DISTINCT trip_id, driver_id, pickup_ts, dropoff_ts, pickup_ts::DATE AS work_date
    FROM trips
    WHERE status = 'completed' AND driver_id IS NOT NULL
      AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
), waits AS (
    SELECT *, epoch_us(pickup_ts) - epoch_us(lag(dropoff_ts) OVER in_order) AS wait
    FROM rides WINDOW in_order AS (PARTITION BY driver_id, work_date ORDER BY pickup_ts, trip_id)
)
SELECT driver_id, work_date, count(*) AS trips, sum(if(wait > 0, wait, 0)) / 6e7 AS idle_minutes
FROM waits
GROUP BY ALL
