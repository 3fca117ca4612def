-- Reference result of the app_job_seconds report, in DuckDB SQL over the input tables.
WITH jobs AS (
  SELECT app_id, job_id, any_value(status) AS status, any_value(completion_time) AS completion_time,
         any_value(num_failed_tasks) AS num_failed_tasks,
         any_value(CASE WHEN regexp_full_match(completion_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}GMT') THEN epoch_ms(try_strptime(substr(completion_time, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')) END) - any_value(CASE WHEN regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}GMT') THEN epoch_ms(try_strptime(substr(submission_time, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')) END) AS duration_ms,
         any_value(CASE WHEN regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}GMT') THEN epoch_ms(try_strptime(substr(submission_time, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')) END) AS submitted_ms, any_value(CASE WHEN regexp_full_match(completion_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}GMT') THEN epoch_ms(try_strptime(substr(completion_time, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')) END) AS completed_ms
  FROM job_runs GROUP BY app_id, job_id
),
per_app AS (
  SELECT app_id, count(duration_ms) AS finished_jobs, coalesce(sum(duration_ms), 0) / 1000.0 AS job_seconds
  FROM jobs GROUP BY app_id
)
SELECT app_id, finished_jobs, CAST(job_seconds AS DOUBLE) AS job_seconds FROM per_app
