SELECT period, date_trunc(period, driver_status_ts)::DATE AS period_start, city,
       count(DISTINCT driver_id) FILTER (current_status IN ('online', 'on_trip')) AS active_drivers,
       count(DISTINCT driver_id) FILTER (current_status = 'online') AS available_drivers
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM drivers)
GROUP BY ALL
