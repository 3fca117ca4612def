-- Reference result of the status_mix_by_area report, in DuckDB SQL over the input tables.
SELECT area, status, count(*) AS n, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY area) AS share
FROM incidents GROUP BY area, status
