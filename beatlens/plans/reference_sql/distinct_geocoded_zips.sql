-- Reference result of the distinct_geocoded_zips report, in DuckDB SQL over the input tables.
WITH geo AS (SELECT lat, lon, zipcode, CASE WHEN regexp_full_match(regexp_replace(zipcode, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(zipcode, '^\s+|\s+$', '', 'g') AS BIGINT) END AS zip FROM geocodes)
SELECT zip, count(*) AS points FROM geo WHERE zip IS NOT NULL GROUP BY zip
