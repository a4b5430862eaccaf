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
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, email DESC NULLS LAST,
                                 revenue DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST,
                                 country DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn,
           min(landed_at) OVER (PARTITION BY id) AS first_landed_at,
           count(*) OVER (PARTITION BY id) AS versions
    FROM silver)
SELECT id, name, email, age, country, revenue, signup_date, signup_year, signup_month, landed_at,
       first_landed_at, versions
FROM ranked WHERE rn = 1
