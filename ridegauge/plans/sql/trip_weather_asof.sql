WITH latest AS (
    SELECT trip_id, request_time, city,
           (SELECT max(time) FROM weather
            WHERE weather.city = trips.city
              AND time BETWEEN request_time - INTERVAL 180 MINUTE AND request_time) AS time
    FROM trips
)
SELECT trip_id, request_time, city, time AS weather_time,
       (epoch_us(request_time) - epoch_us(time)) / 6e7 AS age_min,
       if(isfinite(temp_c), temp_c, NULL) AS temp_c,
       if(isfinite(precip_mm), precip_mm, NULL) AS precip_mm,
       if(isfinite(wind_kmh), wind_kmh, NULL) AS wind_kmh, weather_desc
FROM latest LEFT JOIN (SELECT DISTINCT * FROM weather) USING (city, time)
