SELECT trip_id, request_time,
       hour(request_time)::INT AS hour,
       (isodow(request_time) - 1)::INT AS weekday,
       dayofweek(request_time)::INT AS request_weekday,
       (isodow(request_time) > 5)::INT AS is_weekend,
       request_time::DATE AS date,
       month(request_time)::INT AS month,
       week(request_time)::INT AS week,
       (request_time::DATE IN (SELECT holiday_date FROM holidays WHERE country = 'IN'))::INT
           AS is_holiday
FROM trips
