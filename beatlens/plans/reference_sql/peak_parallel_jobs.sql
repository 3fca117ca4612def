-- Reference result of the peak_parallel_jobs report, in DuckDB SQL over the input tables.
WITH jobs AS (
  SELECT app_id, job_id,
         any_value(CASE WHEN regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}GMT') THEN epoch_ms(try_strptime(substr(submission_time, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')) END) AS s,
         any_value(CASE WHEN regexp_full_match(completion_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}GMT') THEN epoch_ms(try_strptime(substr(completion_time, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')) END) AS e
  FROM job_runs GROUP BY app_id, job_id
),
running AS (SELECT app_id, s, e FROM jobs WHERE e > s),
moments AS (SELECT app_id, s AS t FROM running UNION SELECT app_id, e FROM running),
spans AS (SELECT app_id, t, lead(t) OVER (PARTITION BY app_id ORDER BY t) AS until FROM moments),
levels AS (
  SELECT m.app_id, m.t, m.until, count(*) AS open
  FROM spans m JOIN running r ON r.app_id = m.app_id AND r.s <= m.t AND r.e > m.t
  WHERE m.until IS NOT NULL GROUP BY ALL
),
peaks AS (SELECT app_id, max(open) AS peak FROM levels GROUP BY app_id),
found AS (
  SELECT l.app_id, p.peak, min(t) AS first, sum(until - t) AS total
  FROM levels l JOIN peaks p ON p.app_id = l.app_id AND p.peak = l.open GROUP BY ALL
)
SELECT a.app_id, CAST(coalesce(peak, 0) AS BIGINT) AS peak_jobs, first AS peak_start_ms, coalesce(total, 0) / 1000.0 AS peak_seconds
FROM (SELECT DISTINCT app_id FROM job_runs) a LEFT JOIN found f USING (app_id)
