SELECT branch_id, branch_name, dealer_id, dealer_name, model_id, model_category, model_name,
       date_id, sale_day, sale_month, sale_year, revenue, units_sold,
       revenue / nullif(units_sold, 0) AS revenue_per_unit_sold
FROM stored_fact
LEFT JOIN stored_dim_branch USING (dim_branch_key)
LEFT JOIN stored_dim_dealer USING (dim_dealer_key)
LEFT JOIN stored_dim_model USING (dim_model_key)
LEFT JOIN stored_dim_date USING (dim_date_key)
