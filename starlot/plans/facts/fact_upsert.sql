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
merged AS (
    SELECT dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM keyed
    GROUP BY ALL
    UNION ALL
    SELECT * FROM stored_fact f
    WHERE NOT EXISTS (
        FROM keyed s
        WHERE f.dim_branch_key IS NOT DISTINCT FROM s.dim_branch_key
          AND f.dim_dealer_key IS NOT DISTINCT FROM s.dim_dealer_key
          AND f.dim_model_key IS NOT DISTINCT FROM s.dim_model_key
          AND f.dim_date_key IS NOT DISTINCT FROM s.dim_date_key
    )
)
SELECT *, revenue / nullif(units_sold, 0) AS revenue_per_unit_sold FROM merged
