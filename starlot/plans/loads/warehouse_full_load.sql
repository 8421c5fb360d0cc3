WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
),
branch_names AS (
    SELECT branch_id,
           first(branch_name ORDER BY modified_at DESC, batch_no DESC, sale_ref DESC) AS name
    FROM current_sales
    GROUP BY branch_id
),
dealer_names AS (
    SELECT dealer_id,
           first(dealer_name ORDER BY modified_at DESC, batch_no DESC, sale_ref DESC) AS name
    FROM current_sales
    GROUP BY dealer_id
)
SELECT branch_id, dealer_id, model_id, date_id,
       branch_names.name AS branch_name, dealer_names.name AS dealer_name,
       string_split(model_id, '-')[1] AS model_category,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
       sum(revenue) / nullif(sum(units_sold), 0) AS revenue_per_unit_sold
FROM current_sales
LEFT JOIN branch_names USING (branch_id)
LEFT JOIN dealer_names USING (dealer_id)
GROUP BY ALL
