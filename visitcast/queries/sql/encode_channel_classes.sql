SELECT
    clientid,
    target_date,
    channelgrouping,
    if(channelgrouping IS NULL, NULL, dense_rank() OVER (ORDER BY channelgrouping NULLS LAST) - 1)::INTEGER
        AS class_code
FROM training_rows
