WITH destinations AS (
    SELECT DISTINCT account_id, web_property_id, custom_data_source_id
    FROM upload_destinations
    WHERE account_id || web_property_id || custom_data_source_id IS NOT NULL
)
SELECT
    unnest((SELECT list(destinations) FROM destinations), recursive := true),
    clientid,
    predicted_has_converted AS dimension21
FROM {{bin_daily_scores}} ANTI JOIN crm_users USING (clientid)
