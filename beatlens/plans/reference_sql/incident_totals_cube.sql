-- Reference result of the incident_totals_cube report, in DuckDB SQL over the input tables.
WITH keyed AS (
  SELECT dr_no, area,
         CASE WHEN regexp_full_match(date_rptd, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
              THEN CAST(year(try_strptime(substr(date_rptd, 1, 10), '%m/%d/%Y')) AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(time_occ, '([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(time_occ AS INTEGER) END AS t
  FROM incidents
),
parts AS (
  SELECT dr_no, area, year, CASE WHEN t >= 500 AND t < 1200 THEN 'Morning' WHEN t >= 1200 AND t < 1700 THEN 'Afternoon' WHEN t >= 1700 AND t < 2100 THEN 'Evening' WHEN t IS NOT NULL THEN 'Night' END AS day_part
  FROM keyed
)
SELECT year, area, day_part, grouping(year) = 1 AS all_years, grouping(area) = 1 AS all_areas, grouping(day_part) = 1 AS all_day_parts,
       count(*) AS n, count(DISTINCT dr_no) AS records
FROM parts GROUP BY CUBE (year, area, day_part)
HAVING count(*) > 0
