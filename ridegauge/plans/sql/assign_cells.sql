SELECT trip_id,
       if(possible, floor(pickup_lat * 128), NULL)::INT AS grid_row,
       if(possible, floor(pickup_lon * 128), NULL)::INT AS grid_col
FROM (SELECT *, abs(pickup_lat) <= 90 AND abs(pickup_lon) <= 180 AS possible FROM trips)
