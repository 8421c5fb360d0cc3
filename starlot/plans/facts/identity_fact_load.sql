WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
),
ranked AS (
    SELECT *, string_split(model_id, '-')[2] AS model_name,
           dense_rank() OVER (ORDER BY branch_name NULLS LAST) AS branch_key,
           dense_rank() OVER (ORDER BY dealer_name NULLS LAST) AS dealer_key,
           dense_rank() OVER (ORDER BY model_name NULLS LAST) AS model_key,
           dense_rank() OVER (ORDER BY date_id NULLS LAST) AS date_key
    FROM current_sales
)
SELECT row_number() OVER (ORDER BY sale_ref) AS sale_id, branch_key, dealer_key, model_key,
       date_key, revenue::DECIMAL(18, 2) AS revenue, units_sold
FROM ranked
WHERE branch_name IS NOT NULL AND dealer_name IS NOT NULL AND model_name IS NOT NULL
  AND date_id IS NOT NULL
