WITH requested AS (
    SELECT city, date_trunc('hour', request_time) AS hour, count(*) AS requests,
           avg(surge_multiplier) FILTER (isfinite(surge_multiplier)) AS surge
    FROM trips GROUP BY ALL
)
SELECT city, time, hour,
       if(isfinite(temp_c), temp_c, NULL) AS temp_c,
       if(isfinite(precip_mm), precip_mm, NULL) AS precip_mm,
       if(isfinite(wind_kmh), wind_kmh, NULL) AS wind_kmh,
       weather_desc, coalesce(requests, 0) AS demand, coalesce(surge, 1) AS avg_surge
FROM (SELECT DISTINCT *, date_trunc('hour', time) AS hour FROM weather)
LEFT JOIN requested USING (city, hour)
