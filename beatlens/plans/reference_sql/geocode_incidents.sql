-- Reference result of the geocode_incidents report, in DuckDB SQL over the input tables.
WITH geo AS (SELECT lat, lon, zipcode, CASE WHEN regexp_full_match(regexp_replace(zipcode, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(zipcode, '^\s+|\s+$', '', 'g') AS BIGINT) END AS zip FROM geocodes)
SELECT i.dr_no, i.area, i.lat, i.lon, g.zipcode, g.zip
FROM incidents i JOIN geo g ON i.lat = g.lat AND i.lon = g.lon
