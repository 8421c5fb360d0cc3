WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
)
SELECT *,
       string_split(model_id, '-')[1] AS model_category,
       string_split(model_id, '-')[2] AS model_name,
       revenue / nullif(units_sold, 0) AS revenue_per_unit_sold,
       CASE
           WHEN sale_ref NOT IN (SELECT sale_ref FROM car_sales WHERE batch_no <= 1) THEN 'inserted'
           WHEN batch_no <= 1 THEN 'kept'
           ELSE 'updated'
       END AS merge_action
FROM current_sales
