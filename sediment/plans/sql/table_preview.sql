SELECT * FROM order_payloads ORDER BY payload_id LIMIT 20
