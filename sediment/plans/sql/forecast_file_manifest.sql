SELECT file_name,
       NULLIF(regexp_extract(file_name, '\.([0-9]{12})\.([^/.]+)\.csv$', 2), '') AS parameter_code,
       try_strptime(regexp_extract(file_name, '\.([0-9]{12})\.([^/.]+)\.csv$', 1), '%Y%m%d%H%M') AS run_time,
       count(*) AS row_count, count(DISTINCT landed_at) AS landings,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       min(CASE WHEN regexp_full_match(Date, '[0-9]{12}') THEN try_strptime(Date, '%Y%m%d%H%M') END) AS min_valid,
       max(CASE WHEN regexp_full_match(Date, '[0-9]{12}') THEN try_strptime(Date, '%Y%m%d%H%M') END) AS max_valid,
       count(DISTINCT (point_id, point_type_id)) FILTER (WHERE point_id IS NOT NULL AND point_type_id IS NOT NULL)
         AS distinct_points
FROM point_forecasts GROUP BY file_name
