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
),
amounts AS (
    SELECT * FROM stored_fact
    UNION ALL
    SELECT * EXCLUDE (sale_ref) FROM keyed
    WHERE sale_ref NOT IN (SELECT sale_ref FROM car_sales WHERE batch_no <= 1)
)
SELECT dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
       sum(revenue) / nullif(sum(units_sold), 0) AS revenue_per_unit_sold
FROM amounts
GROUP BY ALL
