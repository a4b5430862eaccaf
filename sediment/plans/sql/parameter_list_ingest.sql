SELECT *, NULL::TIMESTAMPTZ AS _ingested_at, NULL::VARCHAR AS _source_file FROM forecast_parameters
