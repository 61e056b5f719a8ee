WITH counts AS (
    SELECT zone_id, date_trunc('hour', request_time) AS hour, count(*) AS demand
    FROM trips GROUP BY ALL
), hours AS (
    SELECT zone_id,
           unnest(generate_series(min(hour), (SELECT max(hour) FROM counts), INTERVAL 1 HOUR)) AS hour
    FROM counts WHERE zone_id IS NOT NULL GROUP BY zone_id
), series AS (
    SELECT zone_id, hour, coalesce(demand, 0)::DOUBLE AS demand,
           row_number() OVER (PARTITION BY zone_id ORDER BY hour) AS place,
           count(*) OVER (PARTITION BY zone_id) AS n
    FROM hours LEFT JOIN counts USING (zone_id, hour)
), folds AS (
    SELECT *, n // 6 + 24 * (fold - 1) AS n_train
    FROM (SELECT zone_id, n, unnest(range(1, 6)) AS fold FROM series WHERE place = 1)
), trained AS (
    SELECT zone_id, fold, n_train, list(demand ORDER BY place) AS history
    FROM folds JOIN series USING (zone_id) WHERE place <= n_train GROUP BY ALL
), predicted AS (
    SELECT zone_id, fold, n_train, demand,
           if(place > 168, history[place - 168], history[-1]) AS naive,
           list_avg(history[greatest(n_train - 167, 1):]) AS rolling_avg
    FROM trained JOIN series USING (zone_id) WHERE place - n_train BETWEEN 1 AND 24
), scores AS (
    SELECT zone_id, model, fold::INT AS fold, n_train, count(*) AS n_test,
           avg(abs(demand - yhat)) AS mae,
           sqrt(avg((demand - yhat) ** 2)) AS rmse,
           100 * avg(abs(demand - yhat) / (demand + 1e-8)) AS mape
    FROM predicted UNPIVOT (yhat FOR model IN (naive, rolling_avg))
    GROUP BY ALL
)
SELECT zone_id, model,
       avg(mae) AS mae_mean, stddev_samp(mae) AS mae_std,
       avg(rmse) AS rmse_mean, stddev_samp(rmse) AS rmse_std,
       avg(mape) AS mape_mean, stddev_samp(mape) AS mape_std
FROM scores
GROUP BY ALL
