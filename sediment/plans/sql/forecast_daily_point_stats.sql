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
SELECT point_id, point_type_id, parameter_code, CAST(date AS DATE) AS valid_day, count(*) AS hours,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS value_count,
       min(value) FILTER (WHERE NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE NOT isnan(value)) AS max_value,
       avg(value) FILTER (WHERE NOT isnan(value)) AS mean_value
FROM latest GROUP BY ALL
