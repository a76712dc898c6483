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
daily AS (
    SELECT stop_id, service_date, quantile_cont(CAST(delay_us AS DOUBLE), 0.75) AS p75_us
    FROM perf GROUP BY stop_id, service_date
),
flagged AS (
    SELECT p.*, d.p75_us + 1.5 * p.iqr_us AS fence_us,
           coalesce(p.delay_us > d.p75_us + 1.5 * p.iqr_us, false) AS is_anomalous
    FROM perf p LEFT JOIN daily d ON p.stop_id = d.stop_id AND p.service_date = d.service_date
),
assign AS (
    SELECT DISTINCT trip_id, shape_id, direction_id FROM trips
    WHERE trip_id IS NOT NULL AND trip_id <> '' AND shape_id IS NOT NULL
),
placed AS (
    SELECT l.*, a.shape_id, a.direction_id, r.route_short_name, r.route_long_name
    FROM live l
    LEFT JOIN assign a ON l.trip_id = a.trip_id
    LEFT JOIN (SELECT * FROM routes WHERE route_id IS NOT NULL AND route_id <> '') r ON l.route_id = r.route_id
),
seg AS (
    SELECT route_id, direction_id, current_stop_sequence,
           avg(vehicle_speed_mps) AS segment_avg_speed_mps, stddev_samp(vehicle_speed_mps) AS segment_stddev_speed
    FROM placed GROUP BY route_id, direction_id, current_stop_sequence
),
scored AS (
    SELECT p.*, s.segment_avg_speed_mps, s.segment_stddev_speed,
           CASE WHEN s.segment_stddev_speed IS NULL OR s.segment_stddev_speed = 0 THEN 0.0
                ELSE (p.vehicle_speed_mps - s.segment_avg_speed_mps) / s.segment_stddev_speed END AS speed_z_score
    FROM placed p LEFT JOIN seg s
      ON p.route_id IS NOT DISTINCT FROM s.route_id AND p.direction_id IS NOT DISTINCT FROM s.direction_id
     AND p.current_stop_sequence IS NOT DISTINCT FROM s.current_stop_sequence
),
cong AS (
    SELECT ping_timestamp AS local_ping_timestamp, trip_id, route_id, vehicle_id, vehicle_lat, vehicle_lon,
           vehicle_bearing, vehicle_speed_mps, current_stop_sequence, shape_id, direction_id,
           route_short_name, route_long_name, segment_avg_speed_mps, segment_stddev_speed, speed_z_score,
           coalesce(vehicle_speed_mps <= 2.2 AND round(speed_z_score, 9) < -1.5, false) AS is_congestion_bottleneck
    FROM scored
),
hcong AS (
    SELECT date_trunc('hour', local_ping_timestamp AT TIME ZONE 'UTC') AS congestion_hour, route_id,
           count(*) AS total_pings, count(*) FILTER (WHERE is_congestion_bottleneck) AS bottleneck_pings
    FROM cong GROUP BY ALL
),
hourly AS (
    SELECT date_trunc('hour', f.actual_arrival_timestamp AT TIME ZONE 'UTC') AS performance_hour, f.service_date,
           f.route_id, r.route_short_name, count(*) AS total_arrivals,
           count(*) FILTER (WHERE f.delay_us BETWEEN -60000000 AND 300000000) AS on_time_arrivals,
           count(*) FILTER (WHERE f.is_anomalous) AS anomalous_delay_count,
           quantile_cont(CAST(f.delay_us AS DOUBLE), 0.5) AS median_us
    FROM flagged f LEFT JOIN routes r ON f.route_id = r.route_id
    GROUP BY ALL
),
otp AS (
    SELECT h.performance_hour, h.service_date, h.route_id, h.route_short_name, h.total_arrivals,
           h.on_time_arrivals, h.anomalous_delay_count, (CASE WHEN CAST(h.median_us * 2 AS BIGINT) < 0 THEN -1 ELSE 1 END) * ((abs(CAST(h.median_us * 2 AS BIGINT)) + 600000) // 1200000) / 100.0 AS median_delay_minutes,
           CASE WHEN h.total_arrivals <> 0 THEN (CAST(h.on_time_arrivals AS HUGEINT) * 20000 + h.total_arrivals) // (2 * h.total_arrivals) / 100.0 END AS otp_percentage,
           CASE WHEN c.total_pings <> 0 THEN (CAST(c.bottleneck_pings AS HUGEINT) * 20000 + c.total_pings) // (2 * c.total_pings) / 100.0 END AS congestion_rate
    FROM hourly h LEFT JOIN hcong c ON h.route_id = c.route_id AND h.performance_hour = c.congestion_hour
),
minutes AS (
    SELECT date_trunc('minute', ping_timestamp AT TIME ZONE 'UTC') AS ingestion_minute,
           count(*) AS records_ingested, count(DISTINCT vehicle_id) AS active_reporting_vehicles,
           max(ping_timestamp) AT TIME ZONE 'UTC' AS latest_ping_in_minute
    FROM live GROUP BY ALL
),
health AS (
    SELECT ingestion_minute, records_ingested, active_reporting_vehicles, latest_ping_in_minute,
           CAST(epoch(ingestion_minute) - epoch(lag(ingestion_minute) OVER (ORDER BY ingestion_minute)) AS INTEGER)
               AS seconds_since_last_ingest,
           minute(ingestion_minute) = 5 AS dbt_run_expected
    FROM minutes
)
SELECT (SELECT count(*) FROM cong WHERE is_congestion_bottleneck) AS bottleneck_pings, (SELECT CAST(coalesce(sum(anomalous_delay_count), 0) AS BIGINT) FROM otp) AS severe_delays, (SELECT count(*) FROM staged) AS pings_in_window, (SELECT avg(records_ingested) FROM health) AS mean_pings_per_minute
