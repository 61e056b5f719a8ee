-- The twenty weather readings whose demand lies furthest above the city's norm for that hour.
WITH scored AS (
    SELECT city, time, hour, precip_mm, weather_desc, demand,
           try_divide(demand - avg(demand) OVER alike, stddev_samp(demand) OVER alike)
               AS demand_zscore
    FROM (SELECT *, pmod(hour_number(hour), 24) AS hour_of_day FROM vw_weather_demand)
    WINDOW alike AS (PARTITION BY city, hour_of_day)
)
SELECT *
FROM scored
ORDER BY round(round(demand_zscore, 10), 6) DESC NULLS LAST, city, time
LIMIT 20
