WITH counts AS (
    SELECT zone_id, date_trunc('hour', request_time) AS hour, count(*) AS demand
    FROM trips GROUP BY ALL
), hours AS (
    SELECT zone_id,
           unnest(generate_series(min(hour), (SELECT max(hour) FROM counts), INTERVAL 1 HOUR)) AS hour
    FROM counts WHERE zone_id IS NOT NULL GROUP BY zone_id
), series AS (
    SELECT zone_id, hour, coalesce(demand, 0)::DOUBLE AS demand,
           row_number() OVER (PARTITION BY zone_id ORDER BY hour) AS place,
           count(*) OVER (PARTITION BY zone_id) AS n
    FROM hours LEFT JOIN counts USING (zone_id, hour)
), history AS (
    SELECT *,
           lag(demand, 1) OVER z AS demand_lag1,
           lag(demand, 24) OVER z AS demand_lag24,
           lag(demand, 168) OVER z AS demand_lag168,
           list(demand) OVER (z ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS last_day,
           avg(demand) OVER (z ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS week_mean
    FROM series WINDOW z AS (PARTITION BY zone_id ORDER BY hour)
), surge AS (
    SELECT zone_id, date_trunc('hour', request_time) AS hour, avg(surge_multiplier) AS avg_surge
    FROM trips WHERE isfinite(surge_multiplier) GROUP BY ALL
), latest AS (
    SELECT *, date_trunc('hour', time) AS hour FROM weather
    QUALIFY row_number() OVER (PARTITION BY city, date_trunc('hour', time) ORDER BY time DESC) = 1
)
SELECT zone_id, hour, demand,
       hour(hour)::INT AS hour_of_day,
       (isodow(hour) - 1)::INT AS weekday,
       (isodow(hour) > 5)::INT AS is_weekend,
       (hour::DATE IN (SELECT holiday_date FROM holidays WHERE country = 'IN'))::INT AS is_holiday,
       month(hour)::INT AS month,
       week(hour)::INT AS week,
       demand_lag1, demand_lag24, demand_lag168,
       list_avg(last_day) AS demand_roll_mean_24,
       list_stddev_samp(last_day) AS demand_roll_std_24,
       if(place > 168, week_mean, NULL) AS demand_roll_mean_168,
       if(isfinite(temp_c), temp_c, NULL) AS temp_c,
       if(isfinite(precip_mm), precip_mm, NULL) AS precip_mm,
       if(isfinite(wind_kmh), wind_kmh, NULL) AS wind_kmh,
       EXISTS (
           SELECT 1 FROM local_events e
           WHERE e.zone_id = t.zone_id AND e.start_time < e.end_time
             AND e.start_time < t.hour + INTERVAL 1 HOUR AND e.end_time > t.hour
       )::INT AS is_event_hour,
       avg_surge
FROM history t
LEFT JOIN surge USING (zone_id, hour)
LEFT JOIN zones USING (zone_id)
LEFT JOIN latest USING (city, hour)
WHERE place > 24
