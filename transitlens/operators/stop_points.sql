SELECT stop_id, stop_name, 'POINT (' || rtrim(rtrim(CAST(CAST(stop_lon AS DECIMAL(38,9)) AS VARCHAR), '0'), '.') || ' ' || rtrim(rtrim(CAST(CAST(stop_lat AS DECIMAL(38,9)) AS VARCHAR), '0'), '.') || ')' AS point_wkt FROM stops
