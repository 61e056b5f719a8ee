WITH split AS (
    SELECT line_id,
           [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS raw
    FROM trip_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
), fields AS (
    SELECT line_id, if(len(raw) = 19, raw[:14] || ['1.0'] || raw[15:], raw) AS f
    FROM split WHERE len(raw) IN (19, 20)
), converted AS (
    SELECT line_id, f,
           [if(regexp_full_match(x, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'),
               try_cast(x AS TIMESTAMPTZ), NULL) FOR x IN f] AS t,
           [if(isfinite(try_cast(x AS DOUBLE)), try_cast(x AS DOUBLE), NULL) FOR x IN f] AS d,
           [regexp_full_match(x, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')
            FOR x IN f] AS is_number
    FROM fields
), loaded AS (
    SELECT line_id, f[1] AS trip_id, t[2] AS request_time, t[3] AS pickup_ts, t[4] AS dropoff_ts,
           d[5] AS pickup_lat, d[6] AS pickup_lon, d[7] AS dropoff_lat, d[8] AS dropoff_lon,
           f[9] AS rider_id, f[10] AS driver_id,
           d[11] AS distance_km, d[12] AS duration_min, d[13] AS fare_amount,
           f[14] AS payment_type, d[15] AS surge_multiplier, f[16] AS status,
           f[17] AS city, f[18] AS zone_id, f[19] AS h3_pickup, f[20] AS h3_dropoff
    FROM converted
    WHERE f[1] <> 'trip_id' AND t[2] IS NOT NULL
      AND len([i FOR i IN [3, 4] IF f[i] IS NOT NULL AND t[i] IS NULL]) = 0
      AND len([i FOR i IN [5, 6, 7, 8, 11, 12, 13, 15] IF NOT is_number[i]]) = 0
)
SELECT * FROM loaded
