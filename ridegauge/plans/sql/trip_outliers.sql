WITH completed AS (
    SELECT trip_id,
           if(isfinite(duration_min), duration_min, NULL) AS duration_min,
           if(isfinite(distance_km), distance_km, NULL) AS distance_km,
           if(isfinite(fare_amount), fare_amount, NULL) AS fare_amount,
           if(isfinite(surge_multiplier), surge_multiplier, NULL) AS surge_multiplier
    FROM trips WHERE status = 'completed'
), scored AS (
    SELECT *,
           (fare_amount - (SELECT avg(fare_amount) FROM completed))
               / (SELECT stddev_samp(fare_amount) FROM completed
                  HAVING count(DISTINCT fare_amount) > 1) AS fare_zscore,
           (duration_min - (SELECT avg(duration_min) FROM completed))
               / (SELECT stddev_samp(duration_min) FROM completed
                  HAVING count(DISTINCT duration_min) > 1) AS dur_zscore
    FROM completed
)
SELECT * FROM scored WHERE greatest(abs(fare_zscore), abs(dur_zscore)) > 3 + 1e-10
