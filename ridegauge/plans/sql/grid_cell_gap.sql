WITH requested AS (
    SELECT date_trunc('hour', request_time) AS hour, city,
           floor(pickup_lat * 128)::INT AS grid_row, floor(pickup_lon * 128)::INT AS grid_col,
           count(*) AS demand
    FROM trips WHERE city IS NOT NULL AND abs(pickup_lat) <= 90 AND abs(pickup_lon) <= 180
    GROUP BY ALL
), online AS (
    SELECT date_trunc('hour', driver_status_ts) AS hour, city,
           floor(lat * 128)::INT AS grid_row, floor(lon * 128)::INT AS grid_col,
           count(DISTINCT driver_id) AS drivers
    FROM drivers WHERE current_status = 'online' AND abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY ALL
)
SELECT requested.*, coalesce(drivers, 0) AS available_drivers, demand - available_drivers AS gap,
       demand / drivers AS ratio
FROM requested LEFT JOIN online USING (hour, city, grid_row, grid_col)
