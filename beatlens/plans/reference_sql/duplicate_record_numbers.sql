-- Reference result of the duplicate_record_numbers report, in DuckDB SQL over the input tables.
WITH per_record AS (
  SELECT dr_no, count(*) AS rows, min(CAST(year(CASE WHEN regexp_full_match(date_rptd, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN CAST(try_strptime(substr(date_rptd, 1, 10), '%m/%d/%Y') AS DATE) END) AS INTEGER)) AS first_report_year FROM incidents GROUP BY dr_no
), versions AS (
  SELECT dr_no, count(*) AS versions FROM (SELECT DISTINCT * FROM incidents) v GROUP BY dr_no
)
SELECT p.dr_no, p.rows, v.versions, p.first_report_year
FROM per_record p JOIN versions v USING (dr_no)
WHERE p.rows >= 2
