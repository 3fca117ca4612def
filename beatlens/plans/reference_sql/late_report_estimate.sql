-- Reference result of the late_report_estimate report, in DuckDB SQL over the input tables.
WITH texts AS (
  SELECT date_occ, date_rptd, count(*) AS n FROM incidents
  WHERE regexp_full_match(date_occ, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
    AND regexp_full_match(date_rptd, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
  GROUP BY ALL
),
dated AS (
  SELECT CAST(try_strptime(substr(date_occ, 1, 10), '%m/%d/%Y') AS DATE) AS o, CAST(try_strptime(substr(date_rptd, 1, 10), '%m/%d/%Y') AS DATE) AS r, n FROM texts
),
kept AS (
  SELECT year(o) * 12 + month(o) - 1 AS i, year(r) * 12 + month(r) - 1 AS k, sum(n) AS n
  FROM dated WHERE o IS NOT NULL AND r IS NOT NULL AND k >= i GROUP BY ALL
),
latest AS (SELECT max(k) AS l, max(k - i) AS most FROM kept),
delays AS (SELECT unnest(range(0, most)) AS d FROM latest),
growth AS (
  SELECT d, coalesce(sum(n) FILTER (k - i <= d + 1) / nullif(sum(n) FILTER (k - i <= d), 0), 1) AS g
  FROM delays JOIN kept ON i <= (SELECT l FROM latest) - d - 1 GROUP BY d
),
months AS (SELECT i, sum(n) AS reported FROM kept GROUP BY i),
expected AS (
  SELECT i, reported, reported * coalesce((SELECT product(g) FROM growth WHERE d >= (SELECT l FROM latest) - i), 1) AS expected FROM months
)
SELECT CAST(i // 12 AS INTEGER) AS year, CAST(i % 12 + 1 AS INTEGER) AS month, CAST(reported AS BIGINT) AS reported, expected, reported / expected AS reported_share FROM expected
