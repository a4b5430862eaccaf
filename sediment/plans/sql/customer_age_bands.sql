WITH typed AS (
    SELECT *,
           regexp_replace(age, '^\s+|\s+$', '', 'g') AS age_text,
           CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(signup_date AS DATE) END AS signup_day
    FROM signup_rows
),
silver AS (
    SELECT id, name, lower(trim(email, ' ')) AS email,
           CASE WHEN regexp_full_match(age_text, '[+-]?[0-9]+')
                THEN TRY_CAST(age_text AS INTEGER) END AS age,
           country,
           coalesce(CASE WHEN regexp_full_match(revenue,
                         '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN TRY_CAST(revenue AS DOUBLE) END, 0.0) AS revenue,
           signup_date, landed_file, landed_at,
           CAST(year(signup_day) AS INTEGER) AS signup_year,
           CAST(month(signup_day) AS INTEGER) AS signup_month
    FROM typed
    WHERE id IS NOT NULL AND name IS NOT NULL AND email IS NOT NULL
)
SELECT country,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN '<18' WHEN age < 30 THEN '18-29'
            WHEN age >= 90 THEN '90+'
            ELSE CAST(age // 10 * 10 AS VARCHAR) || '-' || CAST(age // 10 * 10 + 9 AS VARCHAR) END
         AS age_band,
       count(*) AS rows, avg(revenue) AS avg_revenue
FROM silver GROUP BY ALL
