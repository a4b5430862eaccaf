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
cat AS (SELECT DISTINCT point_id, point_type_id FROM point_catalog),
usable AS (
    SELECT DISTINCT run_time, parameter_code, point_id, point_type_id FROM silver
    WHERE date IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
),
runs AS (SELECT DISTINCT run_time, parameter_code FROM silver),
per_run AS (
    SELECT u.run_time, u.parameter_code,
           count(*) FILTER (WHERE c.point_id IS NOT NULL) AS points_present,
           count(*) FILTER (WHERE c.point_id IS NULL) AS foreign_keys
    FROM usable u LEFT JOIN cat c
      ON u.point_id IS NOT DISTINCT FROM c.point_id AND u.point_type_id IS NOT DISTINCT FROM c.point_type_id
    GROUP BY ALL
)
SELECT r.run_time, r.parameter_code, (SELECT count(*) FROM cat) AS points_expected,
       coalesce(p.points_present, 0) AS points_present, coalesce(p.foreign_keys, 0) AS foreign_keys,
       coalesce(p.points_present, 0) / (SELECT count(*) FROM cat) AS coverage
FROM runs r LEFT JOIN per_run p
  ON r.run_time IS NOT DISTINCT FROM p.run_time AND r.parameter_code IS NOT DISTINCT FROM p.parameter_code
