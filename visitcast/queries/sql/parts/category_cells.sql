-- One row per training row and category, with its value as x.
FROM (SELECT row_number() OVER () AS row_id, * FROM {{category_rows}})
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (row_id, clientid, target_date, has_converted))))
