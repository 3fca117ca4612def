-- Reference result of the busiest_areas_by_year report, in DuckDB SQL over the input tables.
WITH counts AS (
  SELECT CAST(year(CASE WHEN regexp_full_match(date_rptd, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN CAST(try_strptime(substr(date_rptd, 1, 10), '%m/%d/%Y') AS DATE) END) AS INTEGER) AS year, area, count(*) AS n
  FROM incidents
  GROUP BY 1, 2
  HAVING year IS NOT NULL
), ranked AS (
  SELECT year, area, n, CAST(row_number() OVER (PARTITION BY year ORDER BY n DESC, area) AS INTEGER) AS rank FROM counts
)
SELECT year, area, n, rank FROM ranked WHERE rank <= 3
