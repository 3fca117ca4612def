-- Reference result of the descent_in_poorest_zips report, in DuckDB SQL over the input tables.
WITH geo AS (SELECT lat, lon, zipcode, CASE WHEN regexp_full_match(regexp_replace(zipcode, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(zipcode, '^\s+|\s+$', '', 'g') AS BIGINT) END AS zip FROM geocodes), income AS (SELECT zip_code, community, CASE WHEN length(regexp_replace(estimated_median_income, '[^0-9]', '', 'g')) > 0 THEN TRY_CAST(regexp_replace(estimated_median_income, '[^0-9]', '', 'g') AS INTEGER) END AS income FROM zip_income),
known AS (SELECT * FROM income WHERE zip_code IN (SELECT zip FROM geo WHERE zip IS NOT NULL)),
candidates AS (SELECT * FROM known WHERE income IS NOT NULL),
chosen AS (SELECT zip_code FROM candidates ORDER BY income ASC, zip_code LIMIT 3),
victims AS (
  SELECT lat, lon, vict_descent FROM incidents
  WHERE vict_descent IS NOT NULL AND CAST(year(CASE WHEN regexp_full_match(date_rptd, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN CAST(try_strptime(substr(date_rptd, 1, 10), '%m/%d/%Y') AS DATE) END) AS INTEGER) = 2015
)
SELECT CASE vict_descent WHEN 'A' THEN 'Other Asian' WHEN 'B' THEN 'Black' WHEN 'C' THEN 'Chinese' WHEN 'D' THEN 'Cambodian' WHEN 'F' THEN 'Filipino' WHEN 'G' THEN 'Guamanian' WHEN 'H' THEN 'Hispanic/Latin/Mexican' WHEN 'I' THEN 'American Indian/Alaskan Native' WHEN 'J' THEN 'Japanese' WHEN 'K' THEN 'Korean' WHEN 'L' THEN 'Laotian' WHEN 'O' THEN 'Other' WHEN 'P' THEN 'Pacific Islander' WHEN 'S' THEN 'Samoan' WHEN 'U' THEN 'Hawaiian' WHEN 'V' THEN 'Vietnamese' WHEN 'W' THEN 'White' WHEN 'X' THEN 'Unknown' WHEN 'Z' THEN 'Asian Indian' ELSE vict_descent END AS victim_descent, count(*) AS n
FROM victims v JOIN geo g ON v.lat = g.lat AND v.lon = g.lon
WHERE g.zip IN (SELECT zip_code FROM chosen)
GROUP BY vict_descent
ORDER BY n DESC, victim_descent
