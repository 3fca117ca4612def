-- Reference result of the incident_trend_by_area report, in DuckDB SQL over the input tables.
WITH counts AS (
  SELECT area, CAST(year(CASE WHEN regexp_full_match(date_rptd, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN CAST(try_strptime(substr(date_rptd, 1, 10), '%m/%d/%Y') AS DATE) END) AS INTEGER) AS year, count(*) AS n
  FROM incidents
  GROUP BY 1, 2
  HAVING year IS NOT NULL
)
SELECT area, year, n,
       lag(year) OVER (PARTITION BY area ORDER BY year) AS prev_year,
       lag(n) OVER (PARTITION BY area ORDER BY year) AS prev_n,
       n - lag(n) OVER (PARTITION BY area ORDER BY year) AS change
FROM counts
