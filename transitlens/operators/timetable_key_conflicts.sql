WITH st AS (SELECT trip_id || '#' || CAST(stop_sequence AS VARCHAR) AS key_value, count(*) AS n FROM stop_times GROUP BY trip_id, arrival_time, departure_time, stop_id, stop_sequence),
tr AS (SELECT trip_id AS key_value, count(*) AS n FROM trips GROUP BY trip_id, route_id, shape_id, direction_id),
ro AS (SELECT route_id AS key_value, count(*) AS n FROM routes GROUP BY route_id, route_short_name, route_long_name, route_type),
so AS (SELECT stop_id AS key_value, count(*) AS n FROM stops GROUP BY stop_id, stop_name, stop_lat, stop_lon),
allk AS (SELECT 'stop_times' AS table_name, * FROM st UNION ALL SELECT 'trips', * FROM tr UNION ALL SELECT 'routes', * FROM ro UNION ALL SELECT 'stops', * FROM so)
SELECT table_name, key_value, CAST(sum(n) AS BIGINT) AS occurrences, count(*) AS distinct_rows FROM allk GROUP BY table_name, key_value HAVING sum(n) > 1
