-- Reference result of the normalize_occurrence_times report, in DuckDB SQL over the input tables.
SELECT time_occ AS raw_time,
       CASE WHEN coalesce(regexp_full_match(time_occ, '([01][0-9]|2[0-3])[0-5][0-9]'), false) THEN substr(time_occ, 1, 2) || ':' || substr(time_occ, 3, 2) || ':00' END AS clock_time,
       count(*) AS n
FROM incidents GROUP BY time_occ
