SELECT *, coalesce(records / nullif(sum(records) OVER (PARTITION BY model_name, actual), 0), 0) AS share
FROM (
    SELECT
        model_name,
        unnest([0, 0, 1, 1]) AS actual,
        unnest([0, 1, 0, 1]) AS predicted,
        unnest([tn, fp, fn, tp]) AS records
    FROM {{threshold_sweep}}
    WHERE threshold_percent = 58
)
