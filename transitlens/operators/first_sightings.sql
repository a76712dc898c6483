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
)
SELECT trip_id, route_id, stop_sequence, service_date, actual_arrival_timestamp AT TIME ZONE 'UTC' AS actual_arrival_timestamp FROM sightings
