WITH points AS (
    SELECT point_id, point_type_id, station_abbr, postal_code, point_name, point_height_masl,
           point_coordinates_lv95_east, point_coordinates_lv95_north,
           CASE WHEN point_coordinates_lv95_east IS NOT NULL AND point_coordinates_lv95_north IS NOT NULL
                     AND NOT isnan(point_coordinates_lv95_east) AND NOT isnan(point_coordinates_lv95_north)
                THEN st_aswkb(('POINT(' || point_coordinates_lv95_east || ' ' || point_coordinates_lv95_north || ')')::GEOMETRY)
           END AS geometry
    FROM point_catalog
)
SELECT * FROM points
