SELECT request_time::DATE AS request_date, city, count(*) AS total_requests,
       avg(surge_multiplier) FILTER (isfinite(surge_multiplier)) AS avg_surge,
       -- The fixed holidays of this report.
       if(request_date IN ('2024-01-01', '2024-01-26', '2024-08-15', '2024-10-02', '2024-10-24',
                           '2024-12-25'), 'holiday', 'regular') AS day_type
FROM trips
GROUP BY request_date, city
