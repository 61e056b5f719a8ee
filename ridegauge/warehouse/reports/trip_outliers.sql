-- Completed trips whose fare or duration lies over three deviations from the mean. The statistics
-- come from a subquery, as a window over all trips would move them into one task.
WITH completed AS (
    SELECT trip_id, finite(duration_min) AS duration_min, finite(distance_km) AS distance_km,
           finite(fare_amount) AS fare_amount, finite(surge_multiplier) AS surge_multiplier
    FROM trips
    WHERE status = 'completed'
), overall AS (
    SELECT struct(avg(fare_amount) AS fare, stddev_samp(fare_amount) AS fare_spread,
                  avg(duration_min) AS duration, stddev_samp(duration_min) AS duration_spread)
    FROM completed
), scored AS (
    SELECT * EXCEPT (usual),
           try_divide(fare_amount - usual.fare, usual.fare_spread) AS fare_zscore,
           try_divide(duration_min - usual.duration, usual.duration_spread) AS dur_zscore
    FROM (SELECT *, (SELECT * FROM overall) AS usual FROM completed)
)
SELECT *
FROM scored
WHERE greatest(abs(fare_zscore), abs(dur_zscore)) > 3 + 1e-10
