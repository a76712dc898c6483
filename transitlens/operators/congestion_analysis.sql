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
)
SELECT local_ping_timestamp AT TIME ZONE 'UTC' AS local_ping_timestamp, trip_id, route_id, vehicle_id, vehicle_lat, vehicle_lon, vehicle_bearing, vehicle_speed_mps, current_stop_sequence, shape_id, direction_id, route_short_name, route_long_name, segment_avg_speed_mps, segment_stddev_speed, speed_z_score, is_congestion_bottleneck FROM cong
