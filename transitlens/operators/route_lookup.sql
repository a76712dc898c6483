SELECT DISTINCT route_short_name, route_id FROM routes ORDER BY route_short_name ASC NULLS LAST, route_id ASC
