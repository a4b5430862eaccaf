WITH latest AS (
    SELECT dag_id, run_id, state, start_date,
           row_number() OVER (PARTITION BY dag_id ORDER BY start_date DESC NULLS LAST, run_id DESC) AS rn
    FROM dag_runs
), success AS (
    SELECT dag_id, run_id, end_date,
           row_number() OVER (PARTITION BY dag_id ORDER BY end_date DESC NULLS LAST, run_id DESC) AS rn
    FROM dag_runs WHERE state = 'success'
)
SELECT l.dag_id, l.run_id AS latest_run_id, l.state AS latest_state, l.start_date AS latest_start,
       s.run_id AS last_success_run_id, s.end_date AS last_success_end
FROM latest l LEFT JOIN success s ON s.dag_id = l.dag_id AND s.rn = 1
WHERE l.rn = 1
