SELECT point_id, point_type_id, NULL::VARCHAR AS station_abbr, postal_code, point_name,
       CAST(CAST(point_height_masl AS FLOAT) AS DOUBLE) AS point_height_masl,
       point_coordinates_lv95_east, point_coordinates_lv95_north, point_coordinates_wgs84_lat,
       point_coordinates_wgs84_lon
FROM point_catalog WHERE point_type_id = 1
