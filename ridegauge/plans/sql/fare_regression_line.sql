WITH line AS (
    SELECT min(distance_km) AS low, max(distance_km) AS high,
           if(low < high, regr_slope(fare_amount, distance_km), NULL) AS slope,
           regr_intercept(fare_amount, distance_km) AS intercept
    FROM trips
    WHERE status = 'completed' AND isfinite(fare_amount) AND isfinite(distance_km)
      AND distance_km < 50
)
SELECT point::INT AS point, low + point * (high - low) / 99 AS distance_km,
       intercept + slope * distance_km AS predicted_fare
FROM (SELECT *, unnest(range(100)) AS point FROM line WHERE low IS NOT NULL)
