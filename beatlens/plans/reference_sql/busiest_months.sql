-- Reference result of the busiest_months report, in DuckDB SQL over the input tables.
WITH monthly AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS crime_total
  FROM (SELECT CASE WHEN regexp_full_match(date_rptd, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN CAST(try_strptime(substr(date_rptd, 1, 10), '%m/%d/%Y') AS DATE) END AS d FROM incidents) dated
  WHERE d IS NOT NULL
  GROUP BY 1, 2
),
ranked AS (
  SELECT year, month, crime_total,
         CAST(row_number() OVER (PARTITION BY year ORDER BY crime_total DESC, month) AS INTEGER) AS row_number
  FROM monthly
)
SELECT year, month, crime_total, row_number FROM ranked WHERE row_number <= 3
