-- Reference result of the report_delay_by_year report, in DuckDB SQL over the input tables.
WITH delays AS (
  SELECT CAST(year(r) AS INTEGER) AS year, CAST(datediff('day', o, r) AS INTEGER) AS delay
  FROM (SELECT CASE WHEN regexp_full_match(date_rptd, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN CAST(try_strptime(substr(date_rptd, 1, 10), '%m/%d/%Y') AS DATE) END AS r, CASE WHEN regexp_full_match(date_occ, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN CAST(try_strptime(substr(date_occ, 1, 10), '%m/%d/%Y') AS DATE) END AS o FROM incidents) p
  WHERE r IS NOT NULL AND o IS NOT NULL
)
SELECT year, count(*) AS rows, avg(delay) AS mean_days, max(delay) AS max_days,
       count(*) FILTER (WHERE delay > 30) AS late
FROM delays GROUP BY 1
