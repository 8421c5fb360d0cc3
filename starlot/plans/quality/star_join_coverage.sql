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
SELECT dim_branch_key IS NOT NULL AS has_branch, dim_dealer_key IS NOT NULL AS has_dealer,
       dim_model_key IS NOT NULL AS has_model, dim_date_key IS NOT NULL AS has_date,
       count(*) AS sale_count,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
       count(*) / (SELECT count(*) FROM current_sales) AS sale_share
FROM keyed
GROUP BY has_branch, has_dealer, has_model, has_date
