SELECT id, name, email, age, country, revenue, signup_date, landed_file, landed_at,
       NULL::TIMESTAMPTZ AS _ingested_at, NULL::VARCHAR AS _source_file
FROM signup_rows
