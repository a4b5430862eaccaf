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
latest AS (
    SELECT point_id, point_type_id, parameter_code, date, value, run_time, landed_at
    FROM (SELECT *, row_number() OVER (PARTITION BY point_id, point_type_id, parameter_code, date
                                       ORDER BY run_time DESC, landed_at DESC, value DESC NULLS LAST) AS rn
          FROM silver WHERE date IS NOT NULL)
    WHERE rn = 1
),
done AS (SELECT 1)
SELECT point_id, point_type_id, date,
       max(value) FILTER (WHERE parameter_code = 'tair2m_h1') AS tair2m_h1,
       max(value) FILTER (WHERE parameter_code = 'tmax2m_d1') AS tmax2m_d1,
       max(value) FILTER (WHERE parameter_code = 'tmin2m_d1') AS tmin2m_d1,
       max(value) FILTER (WHERE parameter_code = 'tdew2m_h1') AS tdew2m_h1,
       max(value) FILTER (WHERE parameter_code = 'rhum2m_h1') AS rhum2m_h1,
       max(value) FILTER (WHERE parameter_code = 'prec_h1') AS prec_h1,
       max(value) FILTER (WHERE parameter_code = 'prec_d1') AS prec_d1,
       max(value) FILTER (WHERE parameter_code = 'prob_prec_h1') AS prob_prec_h1,
       max(value) FILTER (WHERE parameter_code = 'snow_h1') AS snow_h1,
       max(value) FILTER (WHERE parameter_code = 'wspd10m_h1') AS wspd10m_h1,
       max(value) FILTER (WHERE parameter_code = 'wgust10m_h1') AS wgust10m_h1,
       max(value) FILTER (WHERE parameter_code = 'wdir10m_h1') AS wdir10m_h1,
       max(value) FILTER (WHERE parameter_code = 'pmsl_h1') AS pmsl_h1,
       max(value) FILTER (WHERE parameter_code = 'cloud_h1') AS cloud_h1,
       max(value) FILTER (WHERE parameter_code = 'sun_h1') AS sun_h1,
       max(value) FILTER (WHERE parameter_code = 'sun_d1') AS sun_d1,
       max(value) FILTER (WHERE parameter_code = 'grad_h1') AS grad_h1,
       max(value) FILTER (WHERE parameter_code = 'zero_iso_h1') AS zero_iso_h1,
       max(value) FILTER (WHERE parameter_code = 'snowline_h1') AS snowline_h1,
       max(value) FILTER (WHERE parameter_code = 'thunder_prob_h1') AS thunder_prob_h1,
       max(value) FILTER (WHERE parameter_code = 'visib_h1') AS visib_h1,
       max(value) FILTER (WHERE parameter_code = 'uvidx_d1') AS uvidx_d1
FROM latest GROUP BY point_id, point_type_id, date
