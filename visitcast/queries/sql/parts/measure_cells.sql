-- One row per training row and measure, with its value as x.
FROM (SELECT row_number() OVER () AS row_id, * FROM {{measure_rows}})
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (row_id, clientid, target_date, has_converted))))
