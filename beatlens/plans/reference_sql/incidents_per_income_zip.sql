-- Reference result of the incidents_per_income_zip report, in DuckDB SQL over the input tables.
WITH geo AS (SELECT lat, lon, zipcode, CASE WHEN regexp_full_match(regexp_replace(zipcode, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(zipcode, '^\s+|\s+$', '', 'g') AS BIGINT) END AS zip FROM geocodes), income AS (SELECT zip_code, community, CASE WHEN length(regexp_replace(estimated_median_income, '[^0-9]', '', 'g')) > 0 THEN TRY_CAST(regexp_replace(estimated_median_income, '[^0-9]', '', 'g') AS INTEGER) END AS income FROM zip_income),
known AS (SELECT * FROM income WHERE zip_code IN (SELECT zip FROM geo WHERE zip IS NOT NULL)),
candidates AS (SELECT * FROM known WHERE income IS NOT NULL),
per_zip AS (
  SELECT g.zip, count(*) AS incidents FROM incidents i JOIN geo g ON i.lat = g.lat AND i.lon = g.lon
  WHERE g.zip IS NOT NULL GROUP BY g.zip
)
SELECT k.zip_code, k.income, coalesce(p.incidents, 0) AS incidents,
       CAST(row_number() OVER (ORDER BY k.income DESC NULLS LAST, k.zip_code) AS INTEGER) AS income_rank
FROM known k LEFT JOIN per_zip p ON p.zip = k.zip_code
