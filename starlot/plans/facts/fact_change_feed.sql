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
source_grains AS (
    SELECT dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM keyed
    GROUP BY ALL
),
fact_grains AS (
    SELECT dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key, count(*) AS row_count,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM stored_fact
    GROUP BY ALL
)
SELECT s.dim_branch_key, s.dim_dealer_key, s.dim_model_key, s.dim_date_key,
       if(f.row_count IS NULL, 'insert', 'update') AS change_kind,
       f.revenue AS old_revenue, s.revenue AS new_revenue,
       f.units_sold AS old_units, s.units_sold AS new_units
FROM source_grains s
LEFT JOIN fact_grains f
    ON f.dim_branch_key IS NOT DISTINCT FROM s.dim_branch_key
      AND f.dim_dealer_key IS NOT DISTINCT FROM s.dim_dealer_key
      AND f.dim_model_key IS NOT DISTINCT FROM s.dim_model_key
      AND f.dim_date_key IS NOT DISTINCT FROM s.dim_date_key
WHERE f.row_count IS DISTINCT FROM 1
   OR f.revenue IS DISTINCT FROM s.revenue
   OR f.units_sold IS DISTINCT FROM s.units_sold
