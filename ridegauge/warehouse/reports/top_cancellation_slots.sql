-- The twenty slots with the highest cancellation rate. Who cancelled does not matter here, so this
-- does without vw_cancellation_rate and its join.
SELECT zone_id, int(request_hour) AS hour_of_day, count(*) AS total_requests,
       count_if(status = 'cancelled') AS total_cancellations,
       two_decimals(100D * count_if(status = 'cancelled') / count(*)) AS cancel_rate_pct
FROM trips
GROUP BY zone_id, city, request_hour, request_weekday
ORDER BY cancel_rate_pct DESC, zone_id NULLS LAST, city NULLS LAST, hour_of_day, request_weekday
LIMIT 20
