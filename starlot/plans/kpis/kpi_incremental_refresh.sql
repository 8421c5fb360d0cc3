WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
)
SELECT dealer_id, sale_year, sale_month, count(*) AS sale_count,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM current_sales
GROUP BY dealer_id, sale_year, sale_month
