WITH tagged AS (
    SELECT *,
           NULLIF(regexp_extract(file_name, '\.([0-9]{12})\.([^/.]+)\.csv$', 2), '') AS parameter_code,
           CASE WHEN regexp_full_match(regexp_extract(file_name, '\.([0-9]{12})\.([^/.]+)\.csv$', 1), '[0-9]{12}')
                THEN try_strptime(regexp_extract(file_name, '\.([0-9]{12})\.([^/.]+)\.csv$', 1), '%Y%m%d%H%M')
           END AS run_time,
           CASE WHEN regexp_full_match(Date, '[0-9]{12}') THEN try_strptime(Date, '%Y%m%d%H%M') END AS valid_time
    FROM point_forecasts
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY file_name)
),
silver AS (
    SELECT point_id, point_type_id, value, landed_at, parameter_code, run_time, valid_time AS date
    FROM tagged
    WHERE parameter_code IN (SELECT parameter_code FROM forecast_parameters)
),
points AS (
    SELECT point_id, point_type_id, station_abbr, postal_code, point_name, point_height_masl,
           point_coordinates_lv95_east, point_coordinates_lv95_north,
           CASE WHEN point_coordinates_lv95_east IS NOT NULL AND point_coordinates_lv95_north IS NOT NULL
                     AND NOT isnan(point_coordinates_lv95_east) AND NOT isnan(point_coordinates_lv95_north)
                THEN st_aswkb(('POINT(' || point_coordinates_lv95_east || ' ' || point_coordinates_lv95_north || ')')::GEOMETRY)
           END AS geometry
    FROM point_catalog
),
done AS (SELECT 1)
SELECT s.point_id, s.point_type_id, s.value, s.landed_at, s.parameter_code, s.run_time, s.date,
       p.station_abbr, p.postal_code, p.point_name, p.point_height_masl,
       p.point_coordinates_lv95_east, p.point_coordinates_lv95_north, p.geometry
FROM silver s LEFT JOIN points p
  ON s.point_id IS NOT DISTINCT FROM p.point_id AND s.point_type_id IS NOT DISTINCT FROM p.point_type_id
