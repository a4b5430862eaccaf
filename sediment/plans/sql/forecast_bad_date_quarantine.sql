SELECT *,
       CASE WHEN Date IS NULL THEN 'null' WHEN Date = '' THEN 'empty'
            WHEN NOT regexp_full_match(Date, '[0-9]{12}') THEN 'pattern' ELSE 'calendar' END AS reason
FROM point_forecasts
WHERE Date IS NULL OR NOT regexp_full_match(Date, '[0-9]{12}') OR try_strptime(Date, '%Y%m%d%H%M') IS NULL
