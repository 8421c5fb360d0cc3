WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
)
SELECT revenue, units_sold, revenue / nullif(units_sold, 0) AS revenue_per_unit_sold,
       dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key
FROM current_sales
JOIN stored_dim_branch USING (branch_id)
JOIN stored_dim_dealer USING (dealer_id)
JOIN stored_dim_model USING (model_id)
JOIN stored_dim_date USING (date_id)
