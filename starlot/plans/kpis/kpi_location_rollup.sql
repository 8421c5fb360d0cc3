WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
)
SELECT CASE grouping(sales_region, city) WHEN 0 THEN 'city' WHEN 1 THEN 'region' ELSE 'total' END
           AS breakdown,
       sales_region, city, count(*) AS sale_count,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
       count(DISTINCT dealer_id) AS dealer_count
FROM current_sales
LEFT JOIN branch_details USING (branch_id)
GROUP BY ROLLUP (sales_region, city)
