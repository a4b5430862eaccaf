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
per_run AS (
    SELECT point_id, point_type_id, parameter_code, date, run_time, value
    FROM (SELECT *, row_number() OVER (PARTITION BY point_id, point_type_id, parameter_code, date, run_time
                                       ORDER BY landed_at DESC, value DESC NULLS LAST) AS rn
          FROM silver WHERE date IS NOT NULL) WHERE rn = 1
),
lagged AS (
    SELECT *, lag(run_time) OVER w AS prev_run_time, lag(value) OVER w AS prev_value
    FROM per_run
    WINDOW w AS (PARTITION BY point_id, point_type_id, parameter_code, date ORDER BY run_time)
)
SELECT point_id, point_type_id, parameter_code, date, run_time, value, prev_run_time, prev_value,
       value - prev_value AS revision
FROM lagged WHERE prev_run_time IS NOT NULL
