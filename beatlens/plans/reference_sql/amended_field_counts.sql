-- Reference result of the amended_field_counts report, in DuckDB SQL over the input tables.
WITH repeated AS (SELECT * FROM incidents WHERE dr_no IN (SELECT dr_no FROM incidents GROUP BY dr_no HAVING count(*) >= 2))
SELECT 'date_rptd' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT date_rptd) > 1 OR (count(date_rptd) > 0 AND count(date_rptd) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'date_occ' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT date_occ) > 1 OR (count(date_occ) > 0 AND count(date_occ) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'time_occ' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT time_occ) > 1 OR (count(time_occ) > 0 AND count(time_occ) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'area' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT area) > 1 OR (count(area) > 0 AND count(area) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'area_name' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT area_name) > 1 OR (count(area_name) > 0 AND count(area_name) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'rpt_dist_no' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT rpt_dist_no) > 1 OR (count(rpt_dist_no) > 0 AND count(rpt_dist_no) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'part_1_2' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT part_1_2) > 1 OR (count(part_1_2) > 0 AND count(part_1_2) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'crm_cd' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT crm_cd) > 1 OR (count(crm_cd) > 0 AND count(crm_cd) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'crm_cd_desc' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT crm_cd_desc) > 1 OR (count(crm_cd_desc) > 0 AND count(crm_cd_desc) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'mocodes' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT mocodes) > 1 OR (count(mocodes) > 0 AND count(mocodes) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'vict_age' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT vict_age) > 1 OR (count(vict_age) > 0 AND count(vict_age) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'vict_sex' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT vict_sex) > 1 OR (count(vict_sex) > 0 AND count(vict_sex) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'vict_descent' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT vict_descent) > 1 OR (count(vict_descent) > 0 AND count(vict_descent) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'premis_cd' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT premis_cd) > 1 OR (count(premis_cd) > 0 AND count(premis_cd) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'premis_desc' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT premis_desc) > 1 OR (count(premis_desc) > 0 AND count(premis_desc) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'weapon_used_cd' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT weapon_used_cd) > 1 OR (count(weapon_used_cd) > 0 AND count(weapon_used_cd) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'weapon_desc' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT weapon_desc) > 1 OR (count(weapon_desc) > 0 AND count(weapon_desc) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'status' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT status) > 1 OR (count(status) > 0 AND count(status) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'status_desc' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT status_desc) > 1 OR (count(status_desc) > 0 AND count(status_desc) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'crm_cd_1' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT crm_cd_1) > 1 OR (count(crm_cd_1) > 0 AND count(crm_cd_1) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'crm_cd_2' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT crm_cd_2) > 1 OR (count(crm_cd_2) > 0 AND count(crm_cd_2) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'crm_cd_3' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT crm_cd_3) > 1 OR (count(crm_cd_3) > 0 AND count(crm_cd_3) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'crm_cd_4' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT crm_cd_4) > 1 OR (count(crm_cd_4) > 0 AND count(crm_cd_4) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'location' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT location) > 1 OR (count(location) > 0 AND count(location) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'cross_street' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT cross_street) > 1 OR (count(cross_street) > 0 AND count(cross_street) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'lat' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT lat) > 1 OR (count(lat) > 0 AND count(lat) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
UNION ALL
SELECT 'lon' AS column_name, count(*) FILTER (WHERE differs) AS records FROM (SELECT dr_no, count(DISTINCT lon) > 1 OR (count(lon) > 0 AND count(lon) < count(*)) AS differs FROM repeated GROUP BY dr_no) d
