WITH r AS (
    SELECT CAST(date_trunc('month', CAST(timezone('UTC', landed_at) AS DATE)) AS DATE) AS landing_month,
           CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(signup_date AS DATE) END AS signup_day,
           CAST(timezone('UTC', landed_at) AS DATE) AS landed_day
    FROM signup_rows
)
SELECT landing_month, count(*) AS rows, count(signup_day) AS dated_rows,
       count(*) FILTER (WHERE landed_day - signup_day > 30) AS late_rows,
       CAST(max(landed_day - signup_day) AS INTEGER) AS max_delay_days
FROM r GROUP BY landing_month
