WITH plane AS (
    SELECT DISTINCT point_id, point_type_id, point_coordinates_lv95_east AS east,
           point_coordinates_lv95_north AS north
    FROM point_catalog
    WHERE point_coordinates_lv95_east IS NOT NULL AND point_coordinates_lv95_north IS NOT NULL
      AND NOT isnan(point_coordinates_lv95_east) AND NOT isnan(point_coordinates_lv95_north)
),
pairs AS (
    SELECT a.point_id, a.point_type_id, a.east, a.north, b.point_id AS nn_point_id,
           b.point_type_id AS nn_point_type_id,
           (a.east - b.east) * (a.east - b.east) + (a.north - b.north) * (a.north - b.north) AS d2
    FROM plane a JOIN plane b
      ON NOT (a.point_id = b.point_id AND a.point_type_id IS NOT DISTINCT FROM b.point_type_id)
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY point_id, point_type_id, east, north
                                 ORDER BY d2, nn_point_id, nn_point_type_id) AS rn
    FROM pairs
)
SELECT p.point_id, p.point_type_id, p.east, p.north, b.nn_point_id, b.nn_point_type_id, sqrt(b.d2) AS distance_m
FROM plane p LEFT JOIN best b
  ON b.rn = 1 AND p.point_id = b.point_id AND p.point_type_id IS NOT DISTINCT FROM b.point_type_id
 AND p.east = b.east AND p.north = b.north
