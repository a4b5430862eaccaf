WITH tagged AS (
    SELECT *, NULLIF(regexp_extract(file_name, '\.([0-9]{12})\.([^/.]+)\.csv$', 2), '') AS parameter_code,
           CASE WHEN regexp_full_match(Date, '[0-9]{12}') THEN try_strptime(Date, '%Y%m%d%H%M') END AS valid_time
    FROM point_forecasts
),
keys AS (SELECT point_id, point_type_id, count(*) AS n FROM point_catalog GROUP BY ALL),
rowwise AS (
    SELECT t.parameter_code, t.parameter_code IN (SELECT parameter_code FROM forecast_parameters) AS listed,
           t.valid_time, k.n
    FROM tagged t LEFT JOIN keys k
      ON t.point_id IS NOT DISTINCT FROM k.point_id AND t.point_type_id IS NOT DISTINCT FROM k.point_type_id
)
SELECT parameter_code, bool_or(coalesce(listed, false)) AS listed, count(*) AS landed_rows,
       count(*) FILTER (WHERE listed) AS bronze_rows,
       count(*) FILTER (WHERE listed AND valid_time IS NULL) AS null_date_rows,
       CAST(coalesce(sum(coalesce(n, 1)) FILTER (WHERE listed), 0) AS BIGINT) AS gold_rows,
       count(*) FILTER (WHERE listed AND n IS NULL) AS unmatched_rows
FROM rowwise GROUP BY parameter_code
