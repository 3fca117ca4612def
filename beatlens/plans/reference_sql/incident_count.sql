-- Reference result of the incident_count report, in DuckDB SQL over the input tables.
SELECT count(*) AS rows, count(DISTINCT dr_no) AS record_numbers FROM incidents
