SELECT 'signup_rows' AS table_name, count(*) AS row_count, 9 AS column_count FROM signup_rows
UNION ALL SELECT 'point_catalog', count(*), 10 FROM point_catalog
UNION ALL SELECT 'point_forecasts', count(*), 6 FROM point_forecasts
UNION ALL SELECT 'forecast_parameters', count(*), 8 FROM forecast_parameters
UNION ALL SELECT 'order_payloads', count(*), 4 FROM order_payloads
UNION ALL SELECT 'dag_runs', count(*), 9 FROM dag_runs
