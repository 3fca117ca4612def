-- Reference result of the stream_crime_bursts report, in DuckDB SQL over the input tables.
WITH timed AS (
  SELECT DISTINCT area, CAST(try_strptime(substr(date_occ, 1, 10), '%m/%d/%Y') AS DATE) AS day,
         CAST(substr(time_occ, 1, 2) AS INTEGER) // 6 * 6 AS from_hour, dr_no
  FROM incidents
  WHERE regexp_full_match(date_occ, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
    AND regexp_full_match(time_occ, '([01][0-9]|2[0-3])[0-5][0-9]')
),
counts AS (SELECT area, day, from_hour, count(dr_no) AS n FROM timed WHERE day IS NOT NULL GROUP BY ALL),
judged AS (
  SELECT c.area, c.day, c.from_hour, c.n, coalesce(sum(p.n), 0) / 28 AS usual
  FROM counts c LEFT JOIN counts p ON p.area = c.area AND p.from_hour = c.from_hour AND p.day BETWEEN c.day - 28 AND c.day - 1
  GROUP BY ALL
)
SELECT area, day, from_hour, n, CAST(usual AS DOUBLE) AS usual FROM judged
WHERE n >= 3 AND n > usual + 3 * sqrt(usual) AND day > (SELECT min(day) FROM counts) + 27
