-- Reference result of the parse_zip_income report, in DuckDB SQL over the input tables.
WITH income AS (SELECT zip_code, community, CASE WHEN length(regexp_replace(estimated_median_income, '[^0-9]', '', 'g')) > 0 THEN TRY_CAST(regexp_replace(estimated_median_income, '[^0-9]', '', 'g') AS INTEGER) END AS income FROM zip_income) SELECT zip_code, community, income FROM income
