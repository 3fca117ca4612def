-- Reference result of the poorest_zips report, in DuckDB SQL over the input tables.
WITH geo AS (SELECT lat, lon, zipcode, CASE WHEN regexp_full_match(regexp_replace(zipcode, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(zipcode, '^\s+|\s+$', '', 'g') AS BIGINT) END AS zip FROM geocodes), income AS (SELECT zip_code, community, CASE WHEN length(regexp_replace(estimated_median_income, '[^0-9]', '', 'g')) > 0 THEN TRY_CAST(regexp_replace(estimated_median_income, '[^0-9]', '', 'g') AS INTEGER) END AS income FROM zip_income),
known AS (SELECT * FROM income WHERE zip_code IN (SELECT zip FROM geo WHERE zip IS NOT NULL)),
candidates AS (SELECT * FROM known WHERE income IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY income ASC, zip_code) AS INTEGER) AS rank, zip_code, income
FROM candidates ORDER BY income ASC, zip_code LIMIT 3
