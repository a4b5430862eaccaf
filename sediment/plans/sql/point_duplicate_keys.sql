SELECT point_id, point_type_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       count(*) > 1 AS conflicting
FROM (SELECT point_id, point_type_id, station_abbr, postal_code, point_name, point_height_masl,
             point_coordinates_lv95_east, point_coordinates_lv95_north, point_coordinates_wgs84_lat,
             point_coordinates_wgs84_lon, count(*) AS n
      FROM point_catalog GROUP BY ALL)
GROUP BY point_id, point_type_id HAVING sum(n) >= 2
