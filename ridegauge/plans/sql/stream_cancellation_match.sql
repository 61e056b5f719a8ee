SELECT trip_id, city, zone_id, request_time, cancel_time, cancelled_by,
       (epoch_us(cancel_time) - epoch_us(request_time)) / 1e6 AS seconds_to_cancel
FROM (SELECT DISTINCT * FROM trips) JOIN (SELECT DISTINCT * FROM cancellations) USING (trip_id)
