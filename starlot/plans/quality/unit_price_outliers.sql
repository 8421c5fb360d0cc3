WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
),
priced AS (
    SELECT sale_ref, model_id, revenue / units_sold AS price,
           median(revenue / units_sold) OVER (PARTITION BY model_id) AS model_median,
           count(*) OVER (PARTITION BY model_id) AS model_sales
    FROM current_sales
    WHERE model_id IS NOT NULL AND revenue > 0 AND units_sold > 0
)
SELECT sale_ref, model_id, price AS revenue_per_unit_sold, model_median,
       if(price > model_median, 'high', 'low') AS direction
FROM priced
WHERE model_sales >= 5 AND (price > 3 * model_median OR price < model_median / 3)
