WITH counts AS (
    SELECT zone_id,
           CASE WHEN request_time::DATE IN (SELECT holiday_date FROM holidays WHERE country = 'IN')
                THEN 'holiday'
                WHEN isodow(request_time) > 5 THEN 'weekend'
                ELSE 'weekday' END AS day_type,
           hour(request_time)::INT AS peak_hour, count(*) AS peak_requests
    FROM trips WHERE zone_id IS NOT NULL GROUP BY ALL
)
SELECT *, sum(peak_requests) OVER alike::BIGINT AS total_requests
FROM counts
WINDOW alike AS (PARTITION BY zone_id, day_type)
QUALIFY row_number() OVER (alike ORDER BY peak_requests DESC, peak_hour) = 1
