SELECT * FROM prediction_rows ANTI JOIN crm_users USING (clientid)
