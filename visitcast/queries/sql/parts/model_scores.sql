-- Every row of the relation feature_rows with its probability under every stored model.
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM feature_rows),
cells AS (
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM numbered)
    UNPIVOT INCLUDE NULLS (x FOR input_column IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL SELECT row_id, '', NULL FROM numbered
), summands AS (
    SELECT
        row_id,
        model_name,
        if(spread = 0, 0, (coalesce(try_cast(x AS DOUBLE), fill_value) - center) / spread) AS scaled,
        weight * CASE kind
            WHEN 'intercept' THEN 1
            WHEN 'scaled' THEN scaled
            WHEN 'minmax' THEN least(greatest(scaled, 0), 1)
            WHEN 'equals' THEN if(x IS NOT DISTINCT FROM category, 1, 0)
            ELSE if(contains(x, category), 1, 0)
        END AS summand
    FROM cells JOIN model_terms USING (input_column)
)
SELECT clientid, target_date, has_converted, model_name, 1 / (1 + exp(least(-z, 700))) AS prob
FROM numbered JOIN (SELECT row_id, model_name, sum(summand) AS z FROM summands GROUP BY ALL) USING (row_id)
