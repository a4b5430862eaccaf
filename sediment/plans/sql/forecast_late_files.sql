WITH landings AS (
    SELECT file_name, landed_at, count(*) AS row_count,
           try_strptime(regexp_extract(file_name, '\.([0-9]{12})\.([^/.]+)\.csv$', 1), '%Y%m%d%H%M') AS run_time
    FROM point_forecasts GROUP BY file_name, landed_at
),
numbered AS (
    SELECT *, CAST(floor((epoch_us(landed_at) - epoch_us(run_time)) / 60000000.0) AS BIGINT) AS delay_minutes,
           CAST(row_number() OVER (PARTITION BY file_name ORDER BY landed_at) AS INTEGER) AS landing_no
    FROM landings
)
SELECT file_name, landed_at, run_time, delay_minutes, row_count, landing_no
FROM numbered WHERE delay_minutes > 1440
