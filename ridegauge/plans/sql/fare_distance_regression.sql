SELECT count(*) AS trips,
       if(count(DISTINCT distance_km) > 1, regr_slope(fare_amount, distance_km), NULL) AS slope,
       if(slope IS NULL, NULL, regr_intercept(fare_amount, distance_km)) AS intercept,
       if(slope IS NULL, NULL, regr_r2(fare_amount, distance_km)) AS r2
FROM trips
WHERE status = 'completed' AND isfinite(fare_amount) AND isfinite(distance_km)
  AND distance_km < 50
