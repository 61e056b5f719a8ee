SELECT city, zone_id, date_trunc('hour', start_time) AS surge_hour,
       max(multiplier) FILTER (isfinite(multiplier)) AS peak_multiplier,
       sum(epoch_us(end_time) - epoch_us(start_time)) / 6e7 AS total_surge_minutes,
       count(DISTINCT surge_id) AS surge_events_count
FROM surge_events
GROUP BY ALL
