SELECT table_name, strftime(ts, '%Y_%m') AS month,
       count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT 'trips' AS table_name, request_time AS ts FROM trips
    UNION ALL
    SELECT 'drivers', driver_status_ts FROM drivers
)
GROUP BY ALL
