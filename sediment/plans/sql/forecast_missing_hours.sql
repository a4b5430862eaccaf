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
hourly AS (
    SELECT run_time, parameter_code,
           CASE WHEN minute(date) = 0 AND second(date) = 0
                THEN CAST(floor((epoch_us(date) - epoch_us(run_time)) / 3600000000.0) AS INTEGER) END AS lead
    FROM silver WHERE parameter_code LIKE '%\_h1' ESCAPE '\' AND date IS NOT NULL
),
per_run AS (
    SELECT run_time, parameter_code,
           coalesce(list(DISTINCT lead) FILTER (WHERE lead BETWEEN 0 AND 240), []) AS leads
    FROM hourly GROUP BY ALL
)
SELECT run_time, parameter_code, CAST(len(leads) AS INTEGER) AS present_hours,
       CAST(241 - len(leads) AS INTEGER) AS missing_hours,
       CAST(list_min(list_filter(range(0, 241), lambda x: NOT list_contains(leads, x))) AS INTEGER) AS first_missing_lead
FROM per_run
