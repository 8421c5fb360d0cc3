WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
),
model_means AS (
    SELECT model_id, avg(revenue) AS revenue, avg(units_sold) AS units_sold
    FROM current_sales
    GROUP BY model_id
),
with_means AS (
    SELECT s.*,
           coalesce(m.revenue, avg(s.revenue) OVER ()) AS mean_revenue,
           coalesce(m.units_sold, avg(s.units_sold) OVER ()) AS mean_units
    FROM current_sales s
    LEFT JOIN model_means m ON m.model_id = s.model_id
)
SELECT sale_ref, model_id,
       coalesce(revenue, mean_revenue) AS revenue,
       coalesce(units_sold, mean_units) AS units_sold,
       revenue IS NULL AND mean_revenue IS NOT NULL AS revenue_imputed,
       units_sold IS NULL AND mean_units IS NOT NULL AS units_imputed,
       coalesce(branch_name, 'Unknown') AS branch_name,
       coalesce(dealer_name, 'Unknown') AS dealer_name,
       coalesce(product_name, 'Unknown') AS product_name
FROM with_means
