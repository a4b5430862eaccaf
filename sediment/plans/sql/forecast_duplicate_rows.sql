SELECT file_name, point_id, point_type_id, Date, value, landed_at, count(*) AS copies
FROM point_forecasts GROUP BY ALL HAVING count(*) >= 2
