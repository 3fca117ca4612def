-- Reference result of the descent_by_income_band report, in DuckDB SQL over the input tables.
WITH geo AS (SELECT lat, lon, zipcode, CASE WHEN regexp_full_match(regexp_replace(zipcode, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(zipcode, '^\s+|\s+$', '', 'g') AS BIGINT) END AS zip FROM geocodes), income AS (SELECT zip_code, community, CASE WHEN length(regexp_replace(estimated_median_income, '[^0-9]', '', 'g')) > 0 THEN TRY_CAST(regexp_replace(estimated_median_income, '[^0-9]', '', 'g') AS INTEGER) END AS income FROM zip_income),
known AS (SELECT * FROM income WHERE zip_code IN (SELECT zip FROM geo WHERE zip IS NOT NULL)),
candidates AS (SELECT * FROM known WHERE income IS NOT NULL),
bands AS (
  SELECT zip_code AS zip,
         CAST(floor(5.0 * (row_number() OVER (ORDER BY income, zip_code) - 1) / count(*) OVER ()) + 1 AS INTEGER) AS band
  FROM candidates
)
SELECT b.band, i.vict_descent AS code, count(*) AS n
FROM incidents i JOIN geo g ON i.lat = g.lat AND i.lon = g.lon JOIN bands b ON b.zip = g.zip
WHERE i.vict_descent IS NOT NULL
GROUP BY 1, 2
