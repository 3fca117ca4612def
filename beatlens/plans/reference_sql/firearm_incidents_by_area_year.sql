-- Reference result of the firearm_incidents_by_area_year report, in DuckDB SQL over the input tables.
SELECT area, year, count(*) AS firearm, count(*) FILTER (WHERE located) AS located
FROM (SELECT area, CAST(year(CASE WHEN regexp_full_match(date_rptd, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN CAST(try_strptime(substr(date_rptd, 1, 10), '%m/%d/%Y') AS DATE) END) AS INTEGER) AS year, coalesce(lat <> 0 AND lon <> 0, false) AS located FROM incidents WHERE coalesce(weapon_used_cd BETWEEN 100 AND 199, false)) t
WHERE year IS NOT NULL GROUP BY 1, 2
