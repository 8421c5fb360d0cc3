WITH looked_up (dimension, natural_id, stored_key, last_key) AS (
    SELECT 'branch', branch_id, dim_branch_key, (SELECT max(dim_branch_key) FROM stored_dim_branch)
    FROM car_sales LEFT JOIN stored_dim_branch USING (branch_id)
    UNION
    SELECT 'dealer', dealer_id, dim_dealer_key, (SELECT max(dim_dealer_key) FROM stored_dim_dealer)
    FROM car_sales LEFT JOIN stored_dim_dealer USING (dealer_id)
    UNION
    SELECT 'model', model_id, dim_model_key, (SELECT max(dim_model_key) FROM stored_dim_model)
    FROM car_sales LEFT JOIN stored_dim_model USING (model_id)
    UNION
    SELECT 'date', date_id, dim_date_key, (SELECT max(dim_date_key) FROM stored_dim_date)
    FROM car_sales LEFT JOIN stored_dim_date USING (date_id)
)
SELECT dimension, natural_id,
       coalesce(
           stored_key,
           coalesce(last_key, 0)
               + row_number() OVER (PARTITION BY dimension, stored_key IS NULL ORDER BY natural_id)
       ) AS surrogate_key,
       stored_key IS NULL AS is_new
FROM looked_up
WHERE natural_id IS NOT NULL
