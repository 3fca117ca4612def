-- Reference result of the job_failure_rate_by_app_name report, in DuckDB SQL over the input tables.
WITH jobs AS (
  SELECT app_id, job_id, any_value(status) AS status, any_value(completion_time) AS completion_time,
         any_value(num_failed_tasks) AS num_failed_tasks,
         any_value(CASE WHEN regexp_full_match(completion_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}GMT') THEN epoch_ms(try_strptime(substr(completion_time, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')) END) - any_value(CASE WHEN regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}GMT') THEN epoch_ms(try_strptime(substr(submission_time, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')) END) AS duration_ms,
         any_value(CASE WHEN regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}GMT') THEN epoch_ms(try_strptime(substr(submission_time, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')) END) AS submitted_ms, any_value(CASE WHEN regexp_full_match(completion_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}GMT') THEN epoch_ms(try_strptime(substr(completion_time, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')) END) AS completed_ms
  FROM job_runs GROUP BY app_id, job_id
)
SELECT r.app_name, count(*) AS jobs, count(*) FILTER (WHERE j.status = 'FAILED') AS failed,
       count(*) FILTER (WHERE j.status IN ('RUNNING', 'UNKNOWN')) AS open,
       CAST(sum(j.num_failed_tasks) AS BIGINT) AS failed_tasks,
       CAST(count(*) FILTER (WHERE j.status = 'FAILED') AS DOUBLE) / count(*) AS failed_share
FROM jobs j JOIN app_runs r USING (app_id) GROUP BY r.app_name
