SELECT DISTINCT trip_id, request_time, status, city, zone_id,
       strftime(request_time, '%Y_%m') AS month,
       request_time::DATE AS request_date,
       hour(request_time)::SMALLINT AS request_hour,
       dayofweek(request_time)::SMALLINT AS request_weekday
FROM trips
