WITH counts AS (
    SELECT zone_id, date_trunc('hour', request_time) AS hour, count(*) AS demand
    FROM trips GROUP BY ALL
), hours AS (
    SELECT zone_id, last,
           unnest(generate_series(min(hour), last + INTERVAL 24 HOUR, INTERVAL 1 HOUR)) AS hour
    FROM counts, (SELECT max(hour) AS last FROM counts)
    WHERE zone_id IS NOT NULL GROUP BY zone_id, last
), series AS (
    SELECT zone_id, hour, if(hour <= last, coalesce(demand, 0), NULL)::DOUBLE AS actual,
           (date_diff('hour', hour, last) + 24) // 24 AS day
    FROM hours LEFT JOIN counts USING (zone_id, hour)
), looking_back AS (
    SELECT *, lag(actual, 168) OVER past AS week_ago, lag(actual) OVER past AS latest,
           avg(actual) OVER (past ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS week_mean
    FROM series WINDOW past AS (PARTITION BY zone_id ORDER BY hour)
), forecasts AS (
    UNPIVOT (
        SELECT zone_id, hour, actual, day, coalesce(week_ago, first(latest) OVER one_day) AS naive,
               first(week_mean) OVER one_day AS rolling_avg
        FROM looking_back WHERE day <= 6 WINDOW one_day AS (PARTITION BY zone_id, day ORDER BY hour)
    ) ON naive, rolling_avg INTO NAME model VALUE yhat
), margins AS (
    SELECT zone_id, model, later AS day, count(*) AS n_errors,
           list_sort(list(abs(actual - yhat)))[ceil(0.95 * (count(*) + 1))::INT] AS margin
    FROM forecasts JOIN (VALUES (0), (1)) AS banded(later) ON day BETWEEN later + 1 AND later + 5
    GROUP BY zone_id, model, later
)
SELECT zone_id, model, hour, actual, yhat, yhat - margin AS yhat_lower, yhat + margin AS yhat_upper,
       coalesce(n_errors, 0) AS n_errors,
       (actual BETWEEN yhat_lower - 1e-9 AND yhat_upper + 1e-9)::INT AS is_covered
FROM forecasts LEFT JOIN margins USING (zone_id, model, day)
WHERE day <= 1
