-- Reference result of the ungeocoded_incidents report, in DuckDB SQL over the input tables.
SELECT dr_no, area, lat, lon FROM incidents i
WHERE NOT EXISTS (SELECT 1 FROM geocodes g WHERE g.lat = i.lat AND g.lon = i.lon)
