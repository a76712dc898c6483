WITH params AS (SELECT max("timestamp") AS as_of FROM pings),
staged AS (
    SELECT p."timestamp" AS ping_timestamp, p.vehicle_id, p.trip_id, p.route_id,
           p.latitude AS vehicle_lat, p.longitude AS vehicle_lon,
           CASE WHEN isnan(p.bearing) THEN NULL ELSE p.bearing END AS vehicle_bearing,
           CASE WHEN isnan(p.speed) THEN NULL ELSE p.speed END AS vehicle_speed_mps,
           p.current_stop_sequence
    FROM pings p, params
    WHERE p.latitude IS NOT NULL AND CAST(p.latitude AS VARCHAR) NOT IN ('nan', '-nan') AND p.latitude <> 0
      AND p.longitude IS NOT NULL AND CAST(p.longitude AS VARCHAR) NOT IN ('nan', '-nan') AND p.longitude <> 0
      AND p."timestamp" >= params.as_of - INTERVAL 48 HOUR
),
live AS (
    SELECT * FROM staged
    WHERE trip_id IS NOT NULL AND trip_id <> '' AND route_id IS NOT NULL
      AND current_stop_sequence IS NOT NULL
),
sightings AS (
    SELECT trip_id, route_id, current_stop_sequence AS stop_sequence,
           CAST(timezone('America/Los_Angeles', ping_timestamp) AS DATE) AS service_date,
           min(ping_timestamp) AS actual_arrival_timestamp
    FROM live
    GROUP BY trip_id, route_id, current_stop_sequence, CAST(timezone('America/Los_Angeles', ping_timestamp) AS DATE)
),
sched AS (
    SELECT trip_id, stop_sequence, stop_id, CASE WHEN regexp_full_match(trim(arrival_time), '(\d+):([0-5]\d):([0-5]\d)') THEN to_seconds(CAST(split_part(trim(arrival_time), ':', 1) AS BIGINT) * 3600 + CAST(split_part(trim(arrival_time), ':', 2) AS BIGINT) * 60 + CAST(split_part(trim(arrival_time), ':', 3) AS BIGINT)) END AS arr
    FROM stop_times
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL
),
joined AS (
    SELECT s.trip_id, s.route_id, s.stop_sequence, s.service_date, s.actual_arrival_timestamp, t.stop_id,
           (CAST(s.service_date AS TIMESTAMP) + t.arr) AT TIME ZONE 'America/Los_Angeles' AS same_ts,
           (CAST(s.service_date - 1 AS TIMESTAMP) + t.arr) AT TIME ZONE 'America/Los_Angeles' AS prev_ts
    FROM sightings s JOIN sched t ON s.trip_id = t.trip_id AND s.stop_sequence = t.stop_sequence
),
choice AS (
    SELECT *, coalesce(NOT ((epoch_us(actual_arrival_timestamp) - epoch_us(same_ts)) BETWEEN -1800000000 AND 7200000000)
                       AND ((epoch_us(actual_arrival_timestamp) - epoch_us(prev_ts)) BETWEEN -1800000000 AND 7200000000),
                       false) AS use_prev
    FROM joined
),
matched AS (
    SELECT trip_id, route_id, stop_sequence, stop_id, actual_arrival_timestamp, use_prev AS matched_previous_day,
           CASE WHEN use_prev THEN service_date - 1 ELSE service_date END AS service_date,
           CASE WHEN use_prev THEN prev_ts ELSE same_ts END AS sched_ts,
           epoch_us(actual_arrival_timestamp) - epoch_us(CASE WHEN use_prev THEN prev_ts ELSE same_ts END) AS delay_us
    FROM choice
),
visits AS (
    SELECT * FROM matched
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, stop_sequence, stop_id, service_date, sched_ts
        ORDER BY coalesce(delay_us BETWEEN -1800000000 AND 7200000000, false) DESC,
                 actual_arrival_timestamp, route_id DESC) = 1
),
seen AS (
    SELECT trip_id, service_date, count(DISTINCT stop_sequence) AS observed_stops FROM visits GROUP BY ALL
),
planned AS (
    SELECT trip_id, count(DISTINCT stop_sequence) AS scheduled_stops, min(arr) AS first_arr, max(arr) AS last_arr
    FROM sched GROUP BY trip_id
)
SELECT s.trip_id, s.service_date, p.scheduled_stops, s.observed_stops,
       (CAST(s.observed_stops AS HUGEINT) * 20000 + p.scheduled_stops) // (2 * p.scheduled_stops) / 100.0
           AS coverage_percentage
FROM seen s JOIN planned p ON s.trip_id = p.trip_id, params
WHERE (CAST(s.service_date AS TIMESTAMP) + p.first_arr) AT TIME ZONE 'America/Los_Angeles'
          >= (params.as_of - INTERVAL 48 HOUR) AT TIME ZONE 'UTC'
  AND (CAST(s.service_date AS TIMESTAMP) + p.last_arr) AT TIME ZONE 'America/Los_Angeles'
          <= params.as_of AT TIME ZONE 'UTC'
