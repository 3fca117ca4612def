-- Reference result of the descent_mix_by_zip report, in DuckDB SQL over the input tables.
WITH geo AS (SELECT lat, lon, zipcode, CASE WHEN regexp_full_match(regexp_replace(zipcode, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(zipcode, '^\s+|\s+$', '', 'g') AS BIGINT) END AS zip FROM geocodes)
SELECT g.zip, i.vict_descent AS code, count(*) AS n
FROM incidents i JOIN geo g ON i.lat = g.lat AND i.lon = g.lon
WHERE i.vict_descent IS NOT NULL AND CAST(year(CASE WHEN regexp_full_match(i.date_rptd, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN CAST(try_strptime(substr(i.date_rptd, 1, 10), '%m/%d/%Y') AS DATE) END) AS INTEGER) = 2015 AND g.zip IS NOT NULL
GROUP BY 1, 2
