WITH models AS (
    SELECT model_id, model_category, model_name,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM stored_fact
    JOIN stored_dim_model USING (dim_model_key)
    GROUP BY dim_model_key, model_id, model_category, model_name
)
SELECT *, revenue / nullif(units_sold, 0) AS revenue_per_unit_sold,
       revenue / nullif(sum(revenue) OVER (PARTITION BY model_category), 0)
           AS category_revenue_share
FROM models
