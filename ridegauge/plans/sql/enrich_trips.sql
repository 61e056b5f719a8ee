WITH latest AS (
    SELECT *, date_trunc('hour', time) AS hour FROM weather
    QUALIFY row_number() OVER (PARTITION BY city, date_trunc('hour', time) ORDER BY time DESC) = 1
)
SELECT trip_id, city, zone_id, hour,
       if(isfinite(temp_c), temp_c, NULL) AS temp_c,
       if(isfinite(precip_mm), precip_mm, NULL) AS precip_mm,
       if(isfinite(wind_kmh), wind_kmh, NULL) AS wind_kmh,
       weather_desc,
       EXISTS (
           SELECT 1 FROM local_events e
           WHERE e.zone_id = t.zone_id AND e.start_time < e.end_time
             AND e.start_time < t.hour + INTERVAL 1 HOUR AND e.end_time > t.hour
       )::INT AS is_event_hour
FROM (SELECT *, date_trunc('hour', request_time) AS hour FROM trips) t
LEFT JOIN latest USING (city, hour)
