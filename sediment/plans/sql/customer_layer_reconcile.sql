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
, b AS (
    SELECT count(*) AS bronze_rows, count(*) FILTER (WHERE id IS NULL) AS null_id,
           count(*) FILTER (WHERE name IS NULL) AS null_name,
           count(*) FILTER (WHERE email IS NULL) AS null_email,
           count(*) FILTER (WHERE id IS NULL OR name IS NULL OR email IS NULL) AS dropped_rows
    FROM signup_rows),
g AS (SELECT count(*) AS gold_groups, sum(n) AS gold_customer_total
      FROM (SELECT count(*) AS n FROM silver GROUP BY country, signup_year))
SELECT bronze_rows, null_id, null_name, null_email, dropped_rows, bronze_rows - dropped_rows AS silver_rows,
       gold_groups, CAST(gold_customer_total AS BIGINT) AS gold_customer_total
FROM b, g
