-- Reference result of the column_null_profile report, in DuckDB SQL over the input tables.
SELECT 'dr_no' AS column_name, count(*) AS rows, count(*) - count(dr_no) AS nulls, count(DISTINCT dr_no) AS distinct_values FROM incidents
UNION ALL
SELECT 'date_rptd' AS column_name, count(*) AS rows, count(*) - count(date_rptd) AS nulls, count(DISTINCT date_rptd) AS distinct_values FROM incidents
UNION ALL
SELECT 'date_occ' AS column_name, count(*) AS rows, count(*) - count(date_occ) AS nulls, count(DISTINCT date_occ) AS distinct_values FROM incidents
UNION ALL
SELECT 'time_occ' AS column_name, count(*) AS rows, count(*) - count(time_occ) AS nulls, count(DISTINCT time_occ) AS distinct_values FROM incidents
UNION ALL
SELECT 'area' AS column_name, count(*) AS rows, count(*) - count(area) AS nulls, count(DISTINCT area) AS distinct_values FROM incidents
UNION ALL
SELECT 'area_name' AS column_name, count(*) AS rows, count(*) - count(area_name) AS nulls, count(DISTINCT area_name) AS distinct_values FROM incidents
UNION ALL
SELECT 'rpt_dist_no' AS column_name, count(*) AS rows, count(*) - count(rpt_dist_no) AS nulls, count(DISTINCT rpt_dist_no) AS distinct_values FROM incidents
UNION ALL
SELECT 'part_1_2' AS column_name, count(*) AS rows, count(*) - count(part_1_2) AS nulls, count(DISTINCT part_1_2) AS distinct_values FROM incidents
UNION ALL
SELECT 'crm_cd' AS column_name, count(*) AS rows, count(*) - count(crm_cd) AS nulls, count(DISTINCT crm_cd) AS distinct_values FROM incidents
UNION ALL
SELECT 'crm_cd_desc' AS column_name, count(*) AS rows, count(*) - count(crm_cd_desc) AS nulls, count(DISTINCT crm_cd_desc) AS distinct_values FROM incidents
UNION ALL
SELECT 'mocodes' AS column_name, count(*) AS rows, count(*) - count(mocodes) AS nulls, count(DISTINCT mocodes) AS distinct_values FROM incidents
UNION ALL
SELECT 'vict_age' AS column_name, count(*) AS rows, count(*) - count(vict_age) AS nulls, count(DISTINCT vict_age) AS distinct_values FROM incidents
UNION ALL
SELECT 'vict_sex' AS column_name, count(*) AS rows, count(*) - count(vict_sex) AS nulls, count(DISTINCT vict_sex) AS distinct_values FROM incidents
UNION ALL
SELECT 'vict_descent' AS column_name, count(*) AS rows, count(*) - count(vict_descent) AS nulls, count(DISTINCT vict_descent) AS distinct_values FROM incidents
UNION ALL
SELECT 'premis_cd' AS column_name, count(*) AS rows, count(*) - count(premis_cd) AS nulls, count(DISTINCT premis_cd) AS distinct_values FROM incidents
UNION ALL
SELECT 'premis_desc' AS column_name, count(*) AS rows, count(*) - count(premis_desc) AS nulls, count(DISTINCT premis_desc) AS distinct_values FROM incidents
UNION ALL
SELECT 'weapon_used_cd' AS column_name, count(*) AS rows, count(*) - count(weapon_used_cd) AS nulls, count(DISTINCT weapon_used_cd) AS distinct_values FROM incidents
UNION ALL
SELECT 'weapon_desc' AS column_name, count(*) AS rows, count(*) - count(weapon_desc) AS nulls, count(DISTINCT weapon_desc) AS distinct_values FROM incidents
UNION ALL
SELECT 'status' AS column_name, count(*) AS rows, count(*) - count(status) AS nulls, count(DISTINCT status) AS distinct_values FROM incidents
UNION ALL
SELECT 'status_desc' AS column_name, count(*) AS rows, count(*) - count(status_desc) AS nulls, count(DISTINCT status_desc) AS distinct_values FROM incidents
UNION ALL
SELECT 'crm_cd_1' AS column_name, count(*) AS rows, count(*) - count(crm_cd_1) AS nulls, count(DISTINCT crm_cd_1) AS distinct_values FROM incidents
UNION ALL
SELECT 'crm_cd_2' AS column_name, count(*) AS rows, count(*) - count(crm_cd_2) AS nulls, count(DISTINCT crm_cd_2) AS distinct_values FROM incidents
UNION ALL
SELECT 'crm_cd_3' AS column_name, count(*) AS rows, count(*) - count(crm_cd_3) AS nulls, count(DISTINCT crm_cd_3) AS distinct_values FROM incidents
UNION ALL
SELECT 'crm_cd_4' AS column_name, count(*) AS rows, count(*) - count(crm_cd_4) AS nulls, count(DISTINCT crm_cd_4) AS distinct_values FROM incidents
UNION ALL
SELECT 'location' AS column_name, count(*) AS rows, count(*) - count(location) AS nulls, count(DISTINCT location) AS distinct_values FROM incidents
UNION ALL
SELECT 'cross_street' AS column_name, count(*) AS rows, count(*) - count(cross_street) AS nulls, count(DISTINCT cross_street) AS distinct_values FROM incidents
UNION ALL
SELECT 'lat' AS column_name, count(*) AS rows, count(*) - count(lat) AS nulls, count(DISTINCT lat) AS distinct_values FROM incidents
UNION ALL
SELECT 'lon' AS column_name, count(*) AS rows, count(*) - count(lon) AS nulls, count(DISTINCT lon) AS distinct_values FROM incidents
