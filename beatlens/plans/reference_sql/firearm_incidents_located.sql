-- Reference result of the firearm_incidents_located report, in DuckDB SQL over the input tables.
SELECT area, count(*) AS rows, count(DISTINCT dr_no) AS record_numbers
FROM incidents WHERE coalesce(weapon_used_cd BETWEEN 100 AND 199, false) AND coalesce(lat <> 0 AND lon <> 0, false) GROUP BY area
