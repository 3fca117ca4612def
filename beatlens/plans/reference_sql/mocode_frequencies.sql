-- Reference result of the mocode_frequencies report, in DuckDB SQL over the input tables.
SELECT mocode, count(*) AS rows
FROM (SELECT unnest(list_distinct(string_split_regex(trim(mocodes), ' +'))) AS mocode FROM incidents WHERE mocodes IS NOT NULL) t
WHERE mocode <> ''
GROUP BY mocode
