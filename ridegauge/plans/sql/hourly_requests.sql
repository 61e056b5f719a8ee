SELECT date_trunc('hour', request_time) AS hour, zone_id, count(*) AS requests
FROM trips
GROUP BY ALL
