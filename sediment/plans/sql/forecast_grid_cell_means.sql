WITH tagged AS (
    SELECT *,
           NULLIF(regexp_extract(file_name, '\.([0-9]{12})\.([^/.]+)\.csv$', 2), '') AS parameter_code,
           CASE WHEN regexp_full_match(regexp_extract(file_name, '\.([0-9]{12})\.([^/.]+)\.csv$', 1), '[0-9]{12}')
                THEN try_strptime(regexp_extract(file_name, '\.([0-9]{12})\.([^/.]+)\.csv$', 1), '%Y%m%d%H%M')
           END AS run_time,
           CASE WHEN regexp_full_match(Date, '[0-9]{12}') THEN try_strptime(Date, '%Y%m%d%H%M') END AS valid_time
    FROM point_forecasts
),
silver AS (
    SELECT point_id, point_type_id, value, landed_at, parameter_code, run_time, valid_time AS date
    FROM tagged
    WHERE parameter_code IN (SELECT parameter_code FROM forecast_parameters)
),
latest AS (
    SELECT point_id, point_type_id, parameter_code, date, value, run_time, landed_at
    FROM (SELECT *, row_number() OVER (PARTITION BY point_id, point_type_id, parameter_code, date
                                       ORDER BY run_time DESC, landed_at DESC, value DESC NULLS LAST) AS rn
          FROM silver WHERE date IS NOT NULL)
    WHERE rn = 1
),
done AS (SELECT 1)
SELECT l.parameter_code, l.date,
       CAST(floor(c.point_coordinates_lv95_east / 10000) AS BIGINT) AS cell_east,
       CAST(floor(c.point_coordinates_lv95_north / 10000) AS BIGINT) AS cell_north,
       count(DISTINCT (l.point_id, l.point_type_id)) AS points,
       avg(l.value) FILTER (WHERE NOT isnan(l.value)) AS mean_value
FROM latest l JOIN point_catalog c
  ON l.point_id IS NOT DISTINCT FROM c.point_id AND l.point_type_id IS NOT DISTINCT FROM c.point_type_id
WHERE c.point_coordinates_lv95_east IS NOT NULL AND c.point_coordinates_lv95_north IS NOT NULL
GROUP BY ALL
