-- Reference result of the feed_records_not_in_incidents report, in DuckDB SQL over the input tables.
WITH firsts AS (SELECT file_name, arg_min(line, line_no) AS header FROM incident_lines GROUP BY file_name),
body AS (
  SELECT l.file_name, l.line_no, l.line FROM incident_lines l JOIN firsts h USING (file_name)
  WHERE l.line <> h.header AND l.line <> ''
),
split AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1),
                        lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"')
                                  WHEN x = '' THEN NULL ELSE x END) AS f
  FROM body
  WHERE regexp_full_match(line, '("(?:[^"]|"")*"|[^",]*)(,("(?:[^"]|"")*"|[^",]*))*')
),
records AS (
  SELECT file_name, line_no, TRY_CAST(f[1] AS BIGINT) AS dr_no, f[2] AS date_rptd, f[3] AS date_occ, f[4] AS time_occ, TRY_CAST(f[5] AS BIGINT) AS area, f[6] AS area_name, TRY_CAST(f[7] AS INTEGER) AS rpt_dist_no, TRY_CAST(f[8] AS INTEGER) AS part_1_2, TRY_CAST(f[9] AS INTEGER) AS crm_cd, f[10] AS crm_cd_desc, f[11] AS mocodes, TRY_CAST(f[12] AS INTEGER) AS vict_age, f[13] AS vict_sex, f[14] AS vict_descent, TRY_CAST(f[15] AS INTEGER) AS premis_cd, f[16] AS premis_desc, TRY_CAST(f[17] AS INTEGER) AS weapon_used_cd, f[18] AS weapon_desc, f[19] AS status, f[20] AS status_desc, TRY_CAST(f[21] AS INTEGER) AS crm_cd_1, TRY_CAST(f[22] AS INTEGER) AS crm_cd_2, TRY_CAST(f[23] AS INTEGER) AS crm_cd_3, TRY_CAST(f[24] AS INTEGER) AS crm_cd_4, f[25] AS location, f[26] AS cross_street, TRY_CAST(f[27] AS DOUBLE) AS lat, TRY_CAST(f[28] AS DOUBLE) AS lon
  FROM split WHERE len(f) = 28
)
SELECT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, weapon_used_cd, weapon_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, location, cross_street, lat, lon FROM records
EXCEPT ALL
SELECT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, weapon_used_cd, weapon_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, location, cross_street, lat, lon FROM incidents
