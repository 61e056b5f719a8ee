SELECT trip_id, km AS distance_km,
       CASE WHEN count(km) OVER () < 2 THEN NULL
            WHEN min(km) OVER () = max(km) OVER () THEN 0
            ELSE (km - avg(km) OVER ()) / stddev_samp(km) OVER () END AS zscore
FROM (SELECT trip_id, if(isfinite(distance_km), distance_km, NULL) AS km FROM trips)
