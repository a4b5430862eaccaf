WITH entries AS (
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
)
SELECT o.*, CASE WHEN o.payload IS NULL THEN 'null' ELSE 'malformed' END AS reason
FROM order_payloads o WHERE payload_id NOT IN (SELECT payload_id FROM valid)
