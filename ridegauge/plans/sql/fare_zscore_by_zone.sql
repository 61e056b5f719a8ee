SELECT trip_id, zone_id, fare AS fare_amount,
       CASE WHEN count(fare) OVER z < 2 THEN NULL
            WHEN min(fare) OVER z = max(fare) OVER z THEN 0
            ELSE (fare - avg(fare) OVER z) / stddev_samp(fare) OVER z END AS zscore
FROM (SELECT *, if(isfinite(fare_amount), fare_amount, NULL) AS fare FROM trips)
WINDOW z AS (PARTITION BY zone_id)
