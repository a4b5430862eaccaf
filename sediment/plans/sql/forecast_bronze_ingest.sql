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
    SELECT point_id, point_type_id, Date, value, landed_at, parameter_code, run_time,
           NULL::TIMESTAMPTZ AS _ingested_at, file_name AS _source_file
    FROM tagged
    WHERE parameter_code IN (SELECT parameter_code FROM forecast_parameters)
),
done AS (SELECT 1)
SELECT * FROM silver
