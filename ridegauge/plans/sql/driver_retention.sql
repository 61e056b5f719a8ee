WITH reports AS (
    SELECT *, date_trunc('week', driver_status_ts)::DATE AS monday FROM drivers
), worked AS (
    SELECT DISTINCT monday, city, driver_id
    FROM reports
    WHERE current_status IN ('online', 'on_trip') AND driver_id IS NOT NULL
), histories AS (
    SELECT week_start, weeks.city, driver_id, bool_or(monday = week_start) AS this_week,
           bool_or(monday = week_start - 7) AS last_week, bool_or(monday < week_start) AS earlier
    FROM (SELECT DISTINCT monday AS week_start, city FROM reports) AS weeks
    LEFT JOIN worked ON worked.city IS NOT DISTINCT FROM weeks.city
    GROUP BY ALL
)
SELECT week_start, city,
       count(*) FILTER (this_week) AS active_drivers,
       count(*) FILTER (this_week AND last_week) AS retained_drivers,
       count(*) FILTER (this_week AND earlier AND NOT last_week) AS returned_drivers,
       count(*) FILTER (this_week AND NOT earlier) AS new_drivers,
       count(*) FILTER (last_week AND NOT this_week) AS lapsed_drivers,
       avg(this_week::INT) FILTER (last_week) AS retention
FROM histories
GROUP BY ALL
