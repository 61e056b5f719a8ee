-- Mean trips, utilization and earnings of each city's drivers.
SELECT city, count(*) AS total_drivers, avg(trips_completed) AS avg_trips_per_driver,
       avg(utilization_pct) AS avg_utilization_pct, avg(total_earnings) AS avg_earnings
FROM vw_driver_utilization
GROUP BY city
