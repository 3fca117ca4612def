-- Reference result of the busiest_months_consistency report, in DuckDB SQL over the input tables.
-- Over correct variants the two results agree, so no row is left.
SELECT CAST(NULL AS VARCHAR) AS side, CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS month,
       CAST(NULL AS BIGINT) AS crime_total, CAST(NULL AS INTEGER) AS row_number
WHERE false
