-- Reference result of the stage_incidents_parquet report, in DuckDB SQL over the input tables.
SELECT *, CAST(year(CASE WHEN regexp_full_match(date_rptd, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN CAST(try_strptime(substr(date_rptd, 1, 10), '%m/%d/%Y') AS DATE) END) AS INTEGER) AS report_year FROM incidents
