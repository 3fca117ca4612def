-- Reference result of the job_wall_clock_seconds report, in DuckDB SQL over the input tables.
WITH jobs AS (
  SELECT app_id, job_id, any_value(status) AS status, any_value(completion_time) AS completion_time,
         any_value(num_failed_tasks) AS num_failed_tasks,
         any_value(CASE WHEN regexp_full_match(completion_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}GMT') THEN epoch_ms(try_strptime(substr(completion_time, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')) END) - any_value(CASE WHEN regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}GMT') THEN epoch_ms(try_strptime(substr(submission_time, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')) END) AS duration_ms,
         any_value(CASE WHEN regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}GMT') THEN epoch_ms(try_strptime(substr(submission_time, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')) END) AS submitted_ms, any_value(CASE WHEN regexp_full_match(completion_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}GMT') THEN epoch_ms(try_strptime(substr(completion_time, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')) END) AS completed_ms
  FROM job_runs GROUP BY app_id, job_id
),
fin AS (SELECT app_id, submitted_ms AS s, completed_ms AS e FROM jobs WHERE duration_ms IS NOT NULL AND completed_ms > submitted_ms),
reach AS (
  SELECT app_id, s, e, max(e) OVER (PARTITION BY app_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM fin
),
covered AS (SELECT app_id, sum(greatest(0, e - greatest(s, coalesce(prev, s)))) AS covered FROM reach GROUP BY app_id),
summed AS (SELECT app_id, coalesce(sum(duration_ms), 0) / 1000.0 AS summed_seconds FROM jobs GROUP BY app_id)
SELECT s.app_id, CAST(s.summed_seconds AS DOUBLE) AS summed_seconds, coalesce(c.covered, 0) / 1000.0 AS covered_seconds
FROM summed s LEFT JOIN covered c USING (app_id)
