WITH per_row AS (
    SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour, "timestamp", vehicle_id, trip_id, route_id,
           latitude, longitude, bearing, speed, current_stop_sequence, count(*) AS n
    FROM pings GROUP BY ALL
)
SELECT hour, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS exact_repeat_rows,
       CAST(coalesce(sum(n) FILTER (WHERE latitude IS NULL OR CAST(latitude AS VARCHAR) IN ('nan', '-nan') OR latitude = 0 OR longitude IS NULL OR CAST(longitude AS VARCHAR) IN ('nan', '-nan') OR longitude = 0), 0) AS BIGINT) AS invalid_coordinates,
       CAST(coalesce(sum(n) FILTER (WHERE trip_id = ''), 0) AS BIGINT) AS out_of_service,
       CAST(coalesce(sum(n) FILTER (WHERE trip_id <> '' AND route_id = ''), 0) AS BIGINT) AS empty_route,
       CAST(coalesce(sum(n) FILTER (WHERE current_stop_sequence IS NULL), 0) AS BIGINT) AS null_sequence,
       CAST(coalesce(sum(n) FILTER (WHERE speed IS NULL OR CAST(speed AS VARCHAR) IN ('nan', '-nan')), 0) AS BIGINT) AS null_speed,
       CAST(coalesce(sum(n) FILTER (WHERE vehicle_id = ''), 0) AS BIGINT) AS empty_vehicle
FROM per_row GROUP BY hour
