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
latest AS (SELECT vehicle_id, max(struct_pack(t := ping_timestamp, trip := trip_id, route := route_id, lat := vehicle_lat, lon := vehicle_lon, speed := vehicle_speed_mps, seq := current_stop_sequence)) AS p FROM staged WHERE vehicle_id <> '' GROUP BY vehicle_id)
SELECT vehicle_id, p.t AT TIME ZONE 'UTC' AS last_seen, p.trip AS trip_id, p.route AS route_id, p.lat AS latitude, p.lon AS longitude, p.speed AS speed, p.seq AS current_stop_sequence FROM latest
