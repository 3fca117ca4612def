-- Reference result of the decode_victim_descent report, in DuckDB SQL over the input tables.
SELECT vict_descent AS code, CASE vict_descent WHEN 'A' THEN 'Other Asian' WHEN 'B' THEN 'Black' WHEN 'C' THEN 'Chinese' WHEN 'D' THEN 'Cambodian' WHEN 'F' THEN 'Filipino' WHEN 'G' THEN 'Guamanian' WHEN 'H' THEN 'Hispanic/Latin/Mexican' WHEN 'I' THEN 'American Indian/Alaskan Native' WHEN 'J' THEN 'Japanese' WHEN 'K' THEN 'Korean' WHEN 'L' THEN 'Laotian' WHEN 'O' THEN 'Other' WHEN 'P' THEN 'Pacific Islander' WHEN 'S' THEN 'Samoan' WHEN 'U' THEN 'Hawaiian' WHEN 'V' THEN 'Vietnamese' WHEN 'W' THEN 'White' WHEN 'X' THEN 'Unknown' WHEN 'Z' THEN 'Asian Indian' ELSE vict_descent END AS victim_descent, count(*) AS n FROM incidents GROUP BY vict_descent
