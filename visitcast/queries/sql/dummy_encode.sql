WITH encoded(place, column_name) AS (
    VALUES (1, 'channelgrouping'), (2, 'device_operatingsystem'), (3, 'earliest_medium')
), levels AS (
    SELECT DISTINCT place, column_name, x
    FROM {{category_cells}} JOIN encoded USING (column_name)
    QUALIFY x > min(x) OVER (PARTITION BY column_name)
), all_rows AS (
    SELECT
        origin,
        clientid,
        target_date,
        [channelgrouping, device_operatingsystem, earliest_medium] AS own,
        (SELECT coalesce(list(levels ORDER BY place, x), []) FROM levels) AS all_levels
    FROM (SELECT 'training' AS origin, * FROM training_rows UNION ALL SELECT 'prediction', * FROM prediction_rows)
)
SELECT
    origin,
    clientid,
    target_date,
    [if(own[l.place] = l.x, 1, 0) FOR l IN all_levels] AS dummies,
    [l.column_name || '_' || l.x FOR l IN all_levels IF own[l.place] = l.x] AS active_names
FROM all_rows
