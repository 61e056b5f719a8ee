SELECT driver_id, driver_status_ts, current_status, city, zone_id,
       if(isfinite(lat), lat, NULL) AS lat, if(isfinite(lon), lon, NULL) AS lon
FROM drivers
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY driver_status_ts DESC) = 1
