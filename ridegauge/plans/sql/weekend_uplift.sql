WITH days AS (
    SELECT city, request_time::DATE AS day, count(*) AS requests FROM trips GROUP BY ALL
)
SELECT city,
       avg(requests) FILTER (isodow(day) < 6) AS weekday_avg,
       avg(requests) FILTER (isodow(day) = 6) AS saturday_avg,
       avg(requests) FILTER (isodow(day) = 7) AS sunday_avg,
       100 * (saturday_avg / weekday_avg - 1) AS saturday_uplift_pct,
       100 * (sunday_avg / weekday_avg - 1) AS sunday_uplift_pct
FROM days
GROUP BY city
