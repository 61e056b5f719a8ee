SELECT request_time::DATE AS request_date, city, count(*) AS total_requests,
       avg(surge_multiplier) FILTER (isfinite(surge_multiplier)) AS avg_surge,
       bool_or(request_time::DATE IN (SELECT holiday_date FROM holidays WHERE country = 'IN'))::INT
           AS is_holiday
FROM trips
GROUP BY request_date, city
