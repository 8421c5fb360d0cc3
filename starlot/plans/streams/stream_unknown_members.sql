WITH sightings (dimension, natural_id, modified_at) AS (
    SELECT 'branch', branch_id, modified_at
    FROM car_sales ANTI JOIN stored_dim_branch USING (branch_id)
    UNION ALL
    SELECT 'dealer', dealer_id, modified_at
    FROM car_sales ANTI JOIN stored_dim_dealer USING (dealer_id)
    UNION ALL
    SELECT 'model', model_id, modified_at
    FROM car_sales ANTI JOIN stored_dim_model USING (model_id)
    UNION ALL
    SELECT 'date', date_id, modified_at
    FROM car_sales ANTI JOIN stored_dim_date USING (date_id)
)
SELECT dimension, natural_id, count(*) AS row_count,
       min(modified_at) AS first_seen_at, max(modified_at) AS last_seen_at
FROM sightings
WHERE natural_id IS NOT NULL
GROUP BY dimension, natural_id
