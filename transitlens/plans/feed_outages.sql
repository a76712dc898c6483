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
SELECT ingestion_minute - to_seconds(seconds_since_last_ingest) AS gap_start, ingestion_minute AS gap_end, CAST(seconds_since_last_ingest // 60 - 1 AS BIGINT) AS missing_minutes FROM health WHERE seconds_since_last_ingest > 120
