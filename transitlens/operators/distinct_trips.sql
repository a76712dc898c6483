WITH assign AS (SELECT DISTINCT trip_id, shape_id, direction_id FROM trips WHERE trip_id IS NOT NULL AND trip_id <> '' AND shape_id IS NOT NULL)
SELECT * FROM assign
