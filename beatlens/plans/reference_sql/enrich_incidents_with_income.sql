-- Reference result of the enrich_incidents_with_income report, in DuckDB SQL over the input tables.
WITH geo AS (SELECT lat, lon, zipcode, CASE WHEN regexp_full_match(regexp_replace(zipcode, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(zipcode, '^\s+|\s+$', '', 'g') AS BIGINT) END AS zip FROM geocodes), income AS (SELECT zip_code, community, CASE WHEN length(regexp_replace(estimated_median_income, '[^0-9]', '', 'g')) > 0 THEN TRY_CAST(regexp_replace(estimated_median_income, '[^0-9]', '', 'g') AS INTEGER) END AS income FROM zip_income)
SELECT i.dr_no, i.area, g.zip, n.income
FROM incidents i
LEFT JOIN geo g ON i.lat = g.lat AND i.lon = g.lon
LEFT JOIN income n ON n.zip_code = g.zip
