WITH plane AS (
    SELECT DISTINCT point_id, point_type_id, point_coordinates_lv95_east AS east,
           point_coordinates_lv95_north AS north
    FROM point_catalog
    WHERE point_coordinates_lv95_east IS NOT NULL AND point_coordinates_lv95_north IS NOT NULL
      AND NOT isnan(point_coordinates_lv95_east) AND NOT isnan(point_coordinates_lv95_north)
),
near AS (
    SELECT a.point_id, a.point_type_id, a.east, a.north,
           count(DISTINCT (b.point_id, b.point_type_id)) AS neighbours
    FROM plane a JOIN plane b
      ON NOT (a.point_id = b.point_id AND a.point_type_id IS NOT DISTINCT FROM b.point_type_id)
     AND (a.east - b.east) * (a.east - b.east) + (a.north - b.north) * (a.north - b.north) <= 25000000.0
    GROUP BY ALL
)
SELECT p.point_id, p.point_type_id, p.east, p.north, coalesce(n.neighbours, 0) AS neighbours
FROM plane p LEFT JOIN near n
  ON p.point_id = n.point_id AND p.point_type_id IS NOT DISTINCT FROM n.point_type_id
 AND p.east = n.east AND p.north = n.north
