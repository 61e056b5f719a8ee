WITH requested AS (
    SELECT city, date_trunc('hour', request_time) AS hour, count(*) AS requests
    FROM trips GROUP BY ALL
), readings AS (
    SELECT city, time, hour, if(isfinite(precip_mm), precip_mm, NULL) AS precip_mm, weather_desc,
           coalesce(requests, 0) AS demand
    FROM (SELECT DISTINCT *, date_trunc('hour', time) AS hour FROM weather)
    LEFT JOIN requested USING (city, hour)
)
SELECT *,
       if(min(demand) OVER alike < max(demand) OVER alike,
          (demand - avg(demand) OVER alike) / stddev_samp(demand) OVER alike, NULL) AS demand_zscore
FROM readings
WINDOW alike AS (PARTITION BY city, hour(hour))
ORDER BY round(demand_zscore, 6) DESC NULLS LAST, city, time
LIMIT 20
