-- Reference result of the victim_age_bands report, in DuckDB SQL over the input tables.
SELECT vict_descent,
       CASE WHEN vict_age >= 65 THEN '65+' WHEN vict_age >= 45 THEN '45-64' WHEN vict_age >= 30 THEN '30-44'
            WHEN vict_age >= 18 THEN '18-29' ELSE '1-17' END AS age_band,
       count(*) AS victims
FROM incidents
WHERE vict_age > 0
GROUP BY 1, 2
