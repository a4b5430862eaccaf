WITH delivered AS (
    SELECT NULLIF(regexp_extract(file_name, '\.([0-9]{12})\.([^/.]+)\.csv$', 2), '') AS parameter_code,
           count(DISTINCT file_name) AS files, count(*) AS row_count
    FROM point_forecasts GROUP BY 1
)
SELECT parameter_code, 'unlisted' AS status, files, row_count FROM delivered
WHERE parameter_code IS NOT NULL AND parameter_code NOT IN (SELECT parameter_code FROM forecast_parameters)
UNION ALL
SELECT parameter_code, 'no_files', 0, 0 FROM forecast_parameters
WHERE parameter_code NOT IN (SELECT parameter_code FROM delivered WHERE parameter_code IS NOT NULL)
