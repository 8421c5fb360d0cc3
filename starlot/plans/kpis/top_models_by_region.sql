WITH models AS (
    SELECT sales_region, sale_year, model_id,
           coalesce(sum(revenue), 0)::BIGINT AS revenue,
           coalesce(sum(units_sold), 0)::BIGINT AS units_sold
    FROM stored_fact
    JOIN stored_dim_branch USING (dim_branch_key)
    JOIN stored_dim_model USING (dim_model_key)
    JOIN stored_dim_date USING (dim_date_key)
    JOIN branch_details USING (branch_id)
    WHERE sales_region IS NOT NULL AND sale_year IS NOT NULL
    GROUP BY sales_region, sale_year, model_id
)
SELECT sales_region, sale_year,
       row_number() OVER (
           PARTITION BY sales_region, sale_year ORDER BY units_sold DESC, revenue DESC, model_id
       )::INT AS model_rank,
       model_id, revenue, units_sold
FROM models
QUALIFY model_rank <= 3
