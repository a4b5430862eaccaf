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
    FROM silver),
entries AS (
    SELECT o.payload_id, e.key, e.value, e.type, e.id
    FROM order_payloads o, json_each(o.payload) e
    WHERE json_valid(o.payload) AND json_type(o.payload) = 'OBJECT'
),
verdict AS (
    SELECT payload_id, bool_and(type IN ('UBIGINT', 'BIGINT', 'DOUBLE')) AS numeric_only FROM entries GROUP BY 1
),
last_values AS (
    SELECT payload_id, key, CAST(value AS DOUBLE) AS value
    FROM (SELECT *, row_number() OVER (PARTITION BY payload_id, key ORDER BY id DESC) AS rn FROM entries)
    WHERE rn = 1
),
valid AS (
    SELECT o.* FROM order_payloads o LEFT JOIN verdict v USING (payload_id)
    WHERE o.payload IS NOT NULL AND json_valid(o.payload) AND json_type(o.payload) = 'OBJECT'
      AND coalesce(v.numeric_only, true)
),
totals AS (
    SELECT o.payload_id, o.customer_id, o.received_at,
           CASE WHEN v.payload_id IS NOT NULL THEN CAST(count(l.key) AS INTEGER) END AS order_count,
           CASE WHEN v.payload_id IS NOT NULL THEN coalesce(sum(l.value), 0.0) END AS total_order_value
    FROM order_payloads o
    LEFT JOIN valid v USING (payload_id)
    LEFT JOIN last_values l ON l.payload_id = v.payload_id
    GROUP BY o.payload_id, o.customer_id, o.received_at, v.payload_id
),
dimension AS (SELECT id, signup_year, signup_month FROM ranked WHERE rn = 1),
per_customer AS (
    SELECT customer_id, count(*) AS payloads, count(total_order_value) AS valid,
           sum(total_order_value) AS value
    FROM totals WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT d.signup_year, d.signup_month, count(*) AS customers,
       count(*) FILTER (WHERE p.valid > 0) AS buying_customers,
       CAST(coalesce(sum(p.payloads), 0) AS BIGINT) AS payloads,
       coalesce(sum(p.value), 0.0) AS order_value
FROM dimension d LEFT JOIN per_customer p ON p.customer_id = d.id
GROUP BY d.signup_year, d.signup_month
