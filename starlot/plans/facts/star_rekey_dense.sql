WITH branch_keys AS (
    SELECT dim_branch_key, row_number() OVER (ORDER BY branch_id) AS new_key FROM stored_dim_branch
),
dealer_keys AS (
    SELECT dim_dealer_key, row_number() OVER (ORDER BY dealer_id) AS new_key FROM stored_dim_dealer
),
model_keys AS (
    SELECT dim_model_key, row_number() OVER (ORDER BY model_id) AS new_key FROM stored_dim_model
),
date_keys AS (
    SELECT dim_date_key, row_number() OVER (ORDER BY date_id) AS new_key FROM stored_dim_date
)
SELECT branch_keys.new_key AS dim_branch_key,
       dealer_keys.new_key AS dim_dealer_key,
       model_keys.new_key AS dim_model_key,
       date_keys.new_key AS dim_date_key,
       revenue, units_sold
FROM stored_fact
LEFT JOIN branch_keys USING (dim_branch_key)
LEFT JOIN dealer_keys USING (dim_dealer_key)
LEFT JOIN model_keys USING (dim_model_key)
LEFT JOIN date_keys USING (dim_date_key)
