SELECT
    clientid,
    target_date,
    transactionrevenue,
    CASE
        WHEN transactionrevenue <= quantile_cont(transactionrevenue, 0.75) OVER () THEN 'zero'
        WHEN transactionrevenue <= quantile_cont(transactionrevenue, 0.9) OVER () THEN 'low'
        WHEN transactionrevenue IS NOT NULL THEN 'high'
    END AS tier
FROM training_rows
