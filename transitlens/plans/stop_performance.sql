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
matched AS (
    SELECT s.trip_id, s.route_id, s.stop_sequence, s.service_date, s.actual_arrival_timestamp,
           (CAST(s.service_date AS TIMESTAMP) + t.arr) AT TIME ZONE 'America/Los_Angeles' AS scheduled_arrival_timestamp,
           t.stop_id
    FROM sightings s JOIN sched t ON s.trip_id = t.trip_id AND s.stop_sequence = t.stop_sequence
),
delays AS (
    SELECT *, epoch_us(actual_arrival_timestamp) - epoch_us(scheduled_arrival_timestamp) AS delay_us,
           (epoch_us(actual_arrival_timestamp) - epoch_us(scheduled_arrival_timestamp)) / 60000000.0 AS delay_minutes
    FROM matched
),
kept AS (
    SELECT * FROM delays WHERE delay_us BETWEEN -1800000000 AND 7200000000
),
spread AS (
    SELECT stop_id, quantile_cont(CAST(delay_us AS DOUBLE), 0.75) - quantile_cont(CAST(delay_us AS DOUBLE), 0.25) AS iqr_us
    FROM kept GROUP BY stop_id
),
perf AS (
    SELECT k.*,
           (epoch_us(k.actual_arrival_timestamp) - epoch_us(lag(k.actual_arrival_timestamp) OVER (
               PARTITION BY k.route_id, k.stop_id, k.service_date
               ORDER BY k.actual_arrival_timestamp, k.trip_id, k.stop_sequence, k.scheduled_arrival_timestamp))) / 60000000.0 AS actual_headway_minutes,
           coalesce(sp.iqr_us, 0) / 60000000.0 AS stop_delay_iqr,
           coalesce(sp.iqr_us, 0) AS iqr_us
    FROM kept k LEFT JOIN spread sp ON k.stop_id = sp.stop_id
),
sp AS (SELECT route_id, stop_id, count(*) AS arrivals, count(*) FILTER (WHERE delay_us BETWEEN -60000000 AND 300000000) AS on_time_arrivals, quantile_cont(CAST(delay_us AS DOUBLE), 0.5) AS median_us FROM perf GROUP BY route_id, stop_id)
SELECT sp.route_id, sp.stop_id, s.stop_name, sp.arrivals, sp.on_time_arrivals, CASE WHEN sp.arrivals <> 0 THEN (CAST(sp.on_time_arrivals AS HUGEINT) * 20000 + sp.arrivals) // (2 * sp.arrivals) / 100.0 END AS otp_percentage, (CASE WHEN CAST(sp.median_us * 2 AS BIGINT) < 0 THEN -1 ELSE 1 END) * ((abs(CAST(sp.median_us * 2 AS BIGINT)) + 600000) // 1200000) / 100.0 AS median_delay_minutes FROM sp LEFT JOIN stops s ON sp.stop_id = s.stop_id
