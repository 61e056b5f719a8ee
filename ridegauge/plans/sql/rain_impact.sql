WITH requested AS (
    SELECT city, date_trunc('hour', request_time) AS hour, count(*) AS requests
    FROM trips GROUP BY ALL
), latest AS (
    SELECT *, date_trunc('hour', time) AS hour FROM weather
    QUALIFY row_number() OVER (PARTITION BY city, date_trunc('hour', time) ORDER BY time DESC) = 1
), hours AS (
    SELECT city, (isfinite(precip_mm) AND precip_mm > 5) IS TRUE AS rainy,
           coalesce(requests, 0) AS demand
    FROM latest LEFT JOIN requested USING (city, hour)
)
SELECT city, count(*) FILTER (rainy) AS rainy_hours, count(*) FILTER (NOT rainy) AS other_hours,
       avg(demand) FILTER (rainy) AS rainy_avg_demand,
       avg(demand) FILTER (NOT rainy) AS other_avg_demand,
       100 * (rainy_avg_demand / nullif(other_avg_demand, 0) - 1) AS uplift_pct
FROM hours
GROUP BY city
