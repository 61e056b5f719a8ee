WITH latest AS (
    SELECT *, date_trunc('hour', time) AS hour FROM weather
    QUALIFY row_number() OVER (PARTITION BY city, date_trunc('hour', time) ORDER BY time DESC) = 1
)
SELECT surge_id, city, zone_id, start_time, end_time,
       if(isfinite(multiplier), multiplier, NULL) AS multiplier,
       if(isfinite(temp_c), temp_c, NULL) AS temp_c,
       if(isfinite(precip_mm), precip_mm, NULL) AS precip_mm,
       if(isfinite(wind_kmh), wind_kmh, NULL) AS wind_kmh,
       weather_desc
FROM (SELECT *, date_trunc('hour', start_time) AS hour FROM surge_events)
LEFT JOIN latest USING (city, hour)
