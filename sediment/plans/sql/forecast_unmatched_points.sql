SELECT f.point_id, f.point_type_id, count(*) AS row_count, count(DISTINCT f.file_name) AS files,
       min(f.landed_at) AS first_landed_at, max(f.landed_at) AS last_landed_at
FROM point_forecasts f
WHERE NOT EXISTS (SELECT 1 FROM point_catalog c WHERE c.point_id IS NOT DISTINCT FROM f.point_id
                  AND c.point_type_id IS NOT DISTINCT FROM f.point_type_id)
GROUP BY f.point_id, f.point_type_id
