WITH measured AS (
    SELECT 'duration_min' AS measure, duration_min AS value, 5 AS width, status FROM trips
    UNION ALL
    SELECT 'distance_km', distance_km, 1, status FROM trips
), bins AS (
    SELECT measure, floor(value / width) * width AS bin_start, width, count(*) AS trips
    FROM measured WHERE status = 'completed' AND isfinite(value) GROUP BY ALL
)
SELECT measure, bin_start, bin_start + width AS bin_end, trips, trips / sum(trips) OVER m AS share,
       sum(trips) OVER (m ORDER BY bin_start) / sum(trips) OVER m AS cumulative_share
FROM bins
WINDOW m AS (PARTITION BY measure)
