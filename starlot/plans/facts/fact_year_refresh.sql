WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
),
keyed AS (
    SELECT sale_ref, dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key, revenue, units_sold
    FROM current_sales
    LEFT JOIN stored_dim_branch USING (branch_id)
    LEFT JOIN stored_dim_dealer USING (dealer_id)
    LEFT JOIN stored_dim_model USING (model_id)
    LEFT JOIN stored_dim_date USING (date_id)
)
SELECT sale_year, dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM keyed
JOIN stored_dim_date USING (dim_date_key)
WHERE sale_year = 2022
GROUP BY ALL
UNION ALL
SELECT sale_year, dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key, revenue, units_sold
FROM stored_fact
LEFT JOIN stored_dim_date USING (dim_date_key)
WHERE sale_year IS DISTINCT FROM 2022
