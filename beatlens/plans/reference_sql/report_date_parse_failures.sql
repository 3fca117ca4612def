-- Reference result of the report_date_parse_failures report, in DuckDB SQL over the input tables.
SELECT column_name, raw_text, count(*) AS n
FROM (SELECT 'date_rptd' AS column_name, date_rptd AS raw_text FROM incidents
      UNION ALL
      SELECT 'date_occ', date_occ FROM incidents) t
WHERE (CASE WHEN regexp_full_match(raw_text, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN CAST(try_strptime(substr(raw_text, 1, 10), '%m/%d/%Y') AS DATE) END) IS NULL
GROUP BY 1, 2
