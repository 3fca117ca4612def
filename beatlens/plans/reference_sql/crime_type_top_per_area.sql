-- Reference result of the crime_type_top_per_area report, in DuckDB SQL over the input tables.
WITH counts AS (SELECT area, crm_cd, count(*) AS n FROM incidents GROUP BY 1, 2),
ranked AS (SELECT area, crm_cd, n, CAST(row_number() OVER (PARTITION BY area ORDER BY n DESC, crm_cd) AS INTEGER) AS rank FROM counts)
SELECT area, crm_cd, n, rank FROM ranked WHERE rank <= 3
