SELECT
    column_name AS feature,
    nullif(corr(x, has_converted), 'NaN') AS correlation,
    row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature)::INTEGER AS strength_rank,
    (abs(correlation) > 0.5) IS TRUE AS suspect
FROM {{measure_cells}}
GROUP BY column_name
