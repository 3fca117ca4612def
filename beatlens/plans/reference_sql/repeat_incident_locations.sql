-- Reference result of the repeat_incident_locations report, in DuckDB SQL over the input tables.
WITH dated AS (
  SELECT lat, lon, CAST(year(CASE WHEN regexp_full_match(date_rptd, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN CAST(try_strptime(substr(date_rptd, 1, 10), '%m/%d/%Y') AS DATE) END) AS INTEGER) AS year
  FROM incidents
  WHERE coalesce(lat <> 0 AND lon <> 0, false)
)
SELECT lat, lon, count(DISTINCT year) AS years, count(*) AS incidents, min(year) AS first_year, max(year) AS last_year
FROM dated
WHERE year IS NOT NULL
GROUP BY lat, lon
HAVING count(DISTINCT year) >= 2
