SELECT trip_id, request_time, hour(request_time)::SMALLINT AS request_hour,
       dayofweek(request_time)::SMALLINT AS request_weekday, request_time::DATE AS request_date
FROM trips
