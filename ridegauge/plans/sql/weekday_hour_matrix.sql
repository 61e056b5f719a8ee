SELECT dayname(request_time) AS day_name, (isodow(request_time) - 1)::INT AS weekday,
       nullif(count(*) FILTER (hour(request_time) = 0), 0) AS h00,
       nullif(count(*) FILTER (hour(request_time) = 1), 0) AS h01,
       nullif(count(*) FILTER (hour(request_time) = 2), 0) AS h02,
       nullif(count(*) FILTER (hour(request_time) = 3), 0) AS h03,
       nullif(count(*) FILTER (hour(request_time) = 4), 0) AS h04,
       nullif(count(*) FILTER (hour(request_time) = 5), 0) AS h05,
       nullif(count(*) FILTER (hour(request_time) = 6), 0) AS h06,
       nullif(count(*) FILTER (hour(request_time) = 7), 0) AS h07,
       nullif(count(*) FILTER (hour(request_time) = 8), 0) AS h08,
       nullif(count(*) FILTER (hour(request_time) = 9), 0) AS h09,
       nullif(count(*) FILTER (hour(request_time) = 10), 0) AS h10,
       nullif(count(*) FILTER (hour(request_time) = 11), 0) AS h11,
       nullif(count(*) FILTER (hour(request_time) = 12), 0) AS h12,
       nullif(count(*) FILTER (hour(request_time) = 13), 0) AS h13,
       nullif(count(*) FILTER (hour(request_time) = 14), 0) AS h14,
       nullif(count(*) FILTER (hour(request_time) = 15), 0) AS h15,
       nullif(count(*) FILTER (hour(request_time) = 16), 0) AS h16,
       nullif(count(*) FILTER (hour(request_time) = 17), 0) AS h17,
       nullif(count(*) FILTER (hour(request_time) = 18), 0) AS h18,
       nullif(count(*) FILTER (hour(request_time) = 19), 0) AS h19,
       nullif(count(*) FILTER (hour(request_time) = 20), 0) AS h20,
       nullif(count(*) FILTER (hour(request_time) = 21), 0) AS h21,
       nullif(count(*) FILTER (hour(request_time) = 22), 0) AS h22,
       nullif(count(*) FILTER (hour(request_time) = 23), 0) AS h23
FROM trips
GROUP BY ALL
