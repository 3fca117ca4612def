-- Reference result of the day_part_by_area report, in DuckDB SQL over the input tables.
WITH parts AS (
  SELECT area, premis_cd, weapon_used_cd, CASE WHEN coalesce(regexp_full_match(time_occ, '([01][0-9]|2[0-3])[0-5][0-9]'), false) THEN CASE WHEN CAST(time_occ AS INTEGER) >= 500 AND CAST(time_occ AS INTEGER) < 1200 THEN 'Morning' WHEN CAST(time_occ AS INTEGER) >= 1200 AND CAST(time_occ AS INTEGER) < 1700 THEN 'Afternoon' WHEN CAST(time_occ AS INTEGER) >= 1700 AND CAST(time_occ AS INTEGER) < 2100 THEN 'Evening' ELSE 'Night' END END AS day_part FROM incidents
)
SELECT area, day_part, count(*) AS n FROM parts WHERE day_part IS NOT NULL GROUP BY 1, 2
