SELECT point_id, point_type_id,
       CASE WHEN usable THEN point_coordinates_lv95_east END AS x,
       CASE WHEN usable THEN point_coordinates_lv95_north END AS y,
       CASE WHEN usable THEN 2056 END AS srid
FROM (SELECT *, point_coordinates_lv95_east IS NOT NULL AND point_coordinates_lv95_north IS NOT NULL
                AND NOT isnan(point_coordinates_lv95_east) AND NOT isnan(point_coordinates_lv95_north) AS usable
      FROM point_catalog)
