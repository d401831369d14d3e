SELECT *, (prob > 0.21)::INTEGER AS predicted_has_converted
FROM {{production_scores}} ANTI JOIN crm_users USING (clientid)
