WITH r AS (
    SELECT *, CASE WHEN state IN ('success', 'failed') AND start_date IS NOT NULL AND end_date IS NOT NULL
                   THEN (epoch_us(end_date) - epoch_us(start_date)) / 1000000.0 END AS dur
    FROM dag_runs
)
SELECT dag_id, count(*) AS runs, count(*) FILTER (WHERE state = 'success') AS success_runs,
       count(*) FILTER (WHERE state = 'failed') AS failed_runs,
       CASE WHEN count(*) FILTER (WHERE state IN ('success', 'failed')) > 0
            THEN count(*) FILTER (WHERE state = 'success') / count(*) FILTER (WHERE state IN ('success', 'failed')) END
         AS success_rate,
       quantile_disc(dur, 0.5) AS median_duration_s, max(dur) AS max_duration_s
FROM r GROUP BY dag_id
