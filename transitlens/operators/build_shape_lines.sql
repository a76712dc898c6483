WITH pts AS (
    SELECT shape_id, shape_pt_sequence, shape_pt_lon, shape_pt_lat, rtrim(rtrim(CAST(CAST(shape_pt_lon AS DECIMAL(38,9)) AS VARCHAR), '0'), '.') || ' ' || rtrim(rtrim(CAST(CAST(shape_pt_lat AS DECIMAL(38,9)) AS VARCHAR), '0'), '.') AS pt
    FROM shape_points WHERE shape_id IS NOT NULL
),
lines AS (
    SELECT shape_id, 'LINESTRING (' || string_agg(pt, ', ' ORDER BY shape_pt_sequence, shape_pt_lon, shape_pt_lat) || ')' AS geometry_wkt
    FROM pts GROUP BY shape_id HAVING count(*) > 1
)
SELECT shape_id, geometry_wkt FROM lines
