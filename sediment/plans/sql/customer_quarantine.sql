WITH checked AS (
    SELECT *,
           regexp_replace(age, '^\s+|\s+$', '', 'g') AS age_text,
           CASE WHEN regexp_full_match(revenue, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(revenue AS DOUBLE) END AS revenue_value,
           CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(signup_date AS DATE) END AS signup_day
    FROM signup_rows
), flagged AS (
    SELECT id, name, email, age, country, revenue, signup_date, landed_file, landed_at,
           concat_ws(',',
               CASE WHEN id IS NULL THEN 'null_id' END,
               CASE WHEN name IS NULL THEN 'null_name' END,
               CASE WHEN email IS NULL THEN 'null_email' END,
               CASE WHEN age IS NOT NULL AND NOT coalesce(regexp_full_match(age_text, '[+-]?[0-9]+')
                         AND TRY_CAST(age_text AS INTEGER) IS NOT NULL, false) THEN 'bad_age' END,
               CASE WHEN revenue IS NOT NULL AND (revenue_value IS NULL OR isnan(revenue_value))
                    THEN 'bad_revenue' END,
               CASE WHEN signup_day IS NULL THEN 'bad_date' END) AS reasons,
           (id IS NULL OR name IS NULL OR email IS NULL) AS dropped
    FROM checked
)
SELECT * FROM flagged WHERE reasons <> ''
