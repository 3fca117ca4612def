-- Reference result of the victim_age_by_descent report, in DuckDB SQL over the input tables.
SELECT vict_descent, count(*) AS victims, avg(vict_age) AS mean_age, min(vict_age) AS min_age, max(vict_age) AS max_age
FROM incidents WHERE vict_age > 0 GROUP BY vict_descent
