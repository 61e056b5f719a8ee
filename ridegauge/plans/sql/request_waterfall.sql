WITH counted AS (
    SELECT city,
           CASE status
               WHEN 'no_driver' THEN 1
               WHEN 'cancelled' THEN CASE cancelled_by WHEN 'rider' THEN 2 WHEN 'driver' THEN 3 ELSE 4 END
               WHEN 'completed' THEN 6
               ELSE 5
           END AS step,
           count(*) AS requests
    FROM trips LEFT JOIN (SELECT DISTINCT trip_id, cancelled_by FROM cancellations) USING (trip_id)
    GROUP BY ALL
)
SELECT city, step,
       ['no_driver', 'cancelled_by_rider', 'cancelled_by_driver', 'cancelled_by_unknown',
        'unknown_status', 'completed'][step] AS outcome,
       requests, 100 * requests / sum(requests) OVER c AS share_pct,
       (sum(requests) OVER (c ORDER BY step DESC) - requests)::BIGINT AS remain
FROM counted
WINDOW c AS (PARTITION BY city)
