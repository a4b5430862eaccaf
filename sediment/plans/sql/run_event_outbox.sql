SELECT run_id, 'pipeline-events' AS topic, dag_id AS key,
       '{"event":"PIPELINE_COMPLETE","dag_id":' || to_json(dag_id) || ',"run_id":' || to_json(run_id)
       || ',"logical_date":' || CASE WHEN ts IS NULL THEN 'null' ELSE
            '"' || strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S')
            || CASE WHEN epoch_us(ts) % 1000000 <> 0
                    THEN '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
            || '+00:00"' END
       || ',"tables":{"bronze":"local.medallion.bronze_customers","silver":"local.medallion.silver_customers","gold":"local.medallion.gold_customer_summary"},"status":"success"}'
         AS value
FROM (SELECT *, coalesce(logical_date, data_interval_start) AS ts FROM dag_runs)
WHERE dag_id = 'customers_medallion' AND state = 'success'
