SELECT point_type_id,
       CAST(floor(point_coordinates_lv95_east / 10000) AS BIGINT) AS cell_east,
       CAST(floor(point_coordinates_lv95_north / 10000) AS BIGINT) AS cell_north,
       count(DISTINCT (point_id, point_type_id)) AS points,
       min(point_height_masl) AS min_height, max(point_height_masl) AS max_height
FROM point_catalog
WHERE point_coordinates_lv95_east IS NOT NULL AND point_coordinates_lv95_north IS NOT NULL
GROUP BY ALL
