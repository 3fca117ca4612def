-- Reference result of the assigned_distance_by_division report, in DuckDB SQL over the input tables.
WITH pairs AS (
  SELECT row_number() OVER () AS pid, i.dr_no, i.area, s.prec, s.division, CAST(year(CASE WHEN regexp_full_match(i.date_rptd, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN CAST(try_strptime(substr(i.date_rptd, 1, 10), '%m/%d/%Y') AS DATE) END) AS INTEGER) AS year,
         i.lat AS lat1, i.lon AS lon1, s.y AS lat2, s.x AS lon2
  FROM incidents i JOIN stations s ON s.prec = i.area
  WHERE coalesce(i.weapon_used_cd BETWEEN 100 AND 199, false) AND coalesce(i.lat <> 0 AND i.lon <> 0, false) AND CAST(year(CASE WHEN regexp_full_match(i.date_rptd, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN CAST(try_strptime(substr(i.date_rptd, 1, 10), '%m/%d/%Y') AS DATE) END) AS INTEGER) IS NOT NULL
),
v0 AS (
  SELECT pid, L, sin(U1) AS su1, cos(U1) AS cu1, sin(U2) AS su2, cos(U2) AS cu2, L AS lam, CAST(NULL AS DOUBLE) AS lam_prev
  FROM (SELECT pid, (lon2 - lon1) * (pi() / 180) AS L,
               atan(0.9966471893352525 * tan(lat1 * (pi() / 180))) AS U1,
               atan(0.9966471893352525 * tan(lat2 * (pi() / 180))) AS U2
        FROM pairs) s
),
v1 AS (
  SELECT pid, L, su1, cu1, su2, cu2, lam AS lam_prev,
         L + (1 - cc) * 0.0033528106647474805 * sa * (sg + cc * ss * (c2m + cc * cs * (-1 + 2 * c2m * c2m))) AS lam
  FROM (SELECT *, 0.0033528106647474805 / 16 * ca2 * (4 + 0.0033528106647474805 * (4 - 3 * ca2)) AS cc
      FROM (SELECT *, CASE WHEN ca2 <> 0 THEN cs - 2 * su1 * su2 / ca2 ELSE 0 END AS c2m
            FROM (SELECT *, 1 - sa * sa AS ca2
                  FROM (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss <> 0 THEN cu1 * cu2 * sin(lam) / ss ELSE 0 END AS sa
                        FROM (SELECT *, sqrt(power(cu2 * sin(lam), 2) + power(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
                                     su1 * su2 + cu1 * cu2 * cos(lam) AS cs
                              FROM v0) a) b) c) d) t
),
v2 AS (
  SELECT pid, L, su1, cu1, su2, cu2, lam AS lam_prev,
         L + (1 - cc) * 0.0033528106647474805 * sa * (sg + cc * ss * (c2m + cc * cs * (-1 + 2 * c2m * c2m))) AS lam
  FROM (SELECT *, 0.0033528106647474805 / 16 * ca2 * (4 + 0.0033528106647474805 * (4 - 3 * ca2)) AS cc
      FROM (SELECT *, CASE WHEN ca2 <> 0 THEN cs - 2 * su1 * su2 / ca2 ELSE 0 END AS c2m
            FROM (SELECT *, 1 - sa * sa AS ca2
                  FROM (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss <> 0 THEN cu1 * cu2 * sin(lam) / ss ELSE 0 END AS sa
                        FROM (SELECT *, sqrt(power(cu2 * sin(lam), 2) + power(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
                                     su1 * su2 + cu1 * cu2 * cos(lam) AS cs
                              FROM v1) a) b) c) d) t
),
v3 AS (
  SELECT pid, L, su1, cu1, su2, cu2, lam AS lam_prev,
         L + (1 - cc) * 0.0033528106647474805 * sa * (sg + cc * ss * (c2m + cc * cs * (-1 + 2 * c2m * c2m))) AS lam
  FROM (SELECT *, 0.0033528106647474805 / 16 * ca2 * (4 + 0.0033528106647474805 * (4 - 3 * ca2)) AS cc
      FROM (SELECT *, CASE WHEN ca2 <> 0 THEN cs - 2 * su1 * su2 / ca2 ELSE 0 END AS c2m
            FROM (SELECT *, 1 - sa * sa AS ca2
                  FROM (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss <> 0 THEN cu1 * cu2 * sin(lam) / ss ELSE 0 END AS sa
                        FROM (SELECT *, sqrt(power(cu2 * sin(lam), 2) + power(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
                                     su1 * su2 + cu1 * cu2 * cos(lam) AS cs
                              FROM v2) a) b) c) d) t
),
v4 AS (
  SELECT pid, L, su1, cu1, su2, cu2, lam AS lam_prev,
         L + (1 - cc) * 0.0033528106647474805 * sa * (sg + cc * ss * (c2m + cc * cs * (-1 + 2 * c2m * c2m))) AS lam
  FROM (SELECT *, 0.0033528106647474805 / 16 * ca2 * (4 + 0.0033528106647474805 * (4 - 3 * ca2)) AS cc
      FROM (SELECT *, CASE WHEN ca2 <> 0 THEN cs - 2 * su1 * su2 / ca2 ELSE 0 END AS c2m
            FROM (SELECT *, 1 - sa * sa AS ca2
                  FROM (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss <> 0 THEN cu1 * cu2 * sin(lam) / ss ELSE 0 END AS sa
                        FROM (SELECT *, sqrt(power(cu2 * sin(lam), 2) + power(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
                                     su1 * su2 + cu1 * cu2 * cos(lam) AS cs
                              FROM v3) a) b) c) d) t
),
v5 AS (
  SELECT pid, L, su1, cu1, su2, cu2, lam AS lam_prev,
         L + (1 - cc) * 0.0033528106647474805 * sa * (sg + cc * ss * (c2m + cc * cs * (-1 + 2 * c2m * c2m))) AS lam
  FROM (SELECT *, 0.0033528106647474805 / 16 * ca2 * (4 + 0.0033528106647474805 * (4 - 3 * ca2)) AS cc
      FROM (SELECT *, CASE WHEN ca2 <> 0 THEN cs - 2 * su1 * su2 / ca2 ELSE 0 END AS c2m
            FROM (SELECT *, 1 - sa * sa AS ca2
                  FROM (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss <> 0 THEN cu1 * cu2 * sin(lam) / ss ELSE 0 END AS sa
                        FROM (SELECT *, sqrt(power(cu2 * sin(lam), 2) + power(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
                                     su1 * su2 + cu1 * cu2 * cos(lam) AS cs
                              FROM v4) a) b) c) d) t
),
v6 AS (
  SELECT pid, L, su1, cu1, su2, cu2, lam AS lam_prev,
         L + (1 - cc) * 0.0033528106647474805 * sa * (sg + cc * ss * (c2m + cc * cs * (-1 + 2 * c2m * c2m))) AS lam
  FROM (SELECT *, 0.0033528106647474805 / 16 * ca2 * (4 + 0.0033528106647474805 * (4 - 3 * ca2)) AS cc
      FROM (SELECT *, CASE WHEN ca2 <> 0 THEN cs - 2 * su1 * su2 / ca2 ELSE 0 END AS c2m
            FROM (SELECT *, 1 - sa * sa AS ca2
                  FROM (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss <> 0 THEN cu1 * cu2 * sin(lam) / ss ELSE 0 END AS sa
                        FROM (SELECT *, sqrt(power(cu2 * sin(lam), 2) + power(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
                                     su1 * su2 + cu1 * cu2 * cos(lam) AS cs
                              FROM v5) a) b) c) d) t
),
v_dist AS (
  SELECT pid, CASE WHEN abs(lam - lam_prev) <= 1e-9 THEN CAST(floor(6356752.314245179 * aa * (sg - dsig) + 0.5) AS BIGINT) END AS distance_m
  FROM (SELECT *, bb * ss * (c2m + bb / 4 * (cs * (-1 + 2 * c2m * c2m) - bb / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m))) AS dsig
        FROM (SELECT *, 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2))) AS aa,
                     u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2))) AS bb
              FROM (SELECT *, ca2 * 0.006739496742276434 AS u2 FROM (SELECT *, 0.0033528106647474805 / 16 * ca2 * (4 + 0.0033528106647474805 * (4 - 3 * ca2)) AS cc
      FROM (SELECT *, CASE WHEN ca2 <> 0 THEN cs - 2 * su1 * su2 / ca2 ELSE 0 END AS c2m
            FROM (SELECT *, 1 - sa * sa AS ca2
                  FROM (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss <> 0 THEN cu1 * cu2 * sin(lam) / ss ELSE 0 END AS sa
                        FROM (SELECT *, sqrt(power(cu2 * sin(lam), 2) + power(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
                                     su1 * su2 + cu1 * cu2 * cos(lam) AS cs
                              FROM v6) a) b) c) d) t) e) f) g
),
dist AS (SELECT p.*, d.distance_m FROM pairs p JOIN v_dist d USING (pid))
SELECT division, format('{:,}', CAST((((sum(distance_m)) * 2 + (count(*))) // (2 * (count(*)))) // 1000 AS BIGINT)) || '.' || lpad(CAST((((sum(distance_m)) * 2 + (count(*))) // (2 * (count(*)))) % 1000 AS VARCHAR), 3, '0') AS mean_distance_km, count(*) AS n
FROM dist GROUP BY division ORDER BY n DESC, division
