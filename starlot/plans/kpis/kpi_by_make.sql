WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
),
spelled AS (SELECT *, nullif(trim(product_name, ' '), '') AS written FROM current_sales),
named AS (
    SELECT *,
           coalesce((SELECT min(standard_name) FROM product_aliases
                     WHERE lower(trim(spelling, ' ')) = lower(written)), written) AS make
    FROM spelled
)
SELECT make, sale_year, count(*) AS sale_count,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM named
GROUP BY make, sale_year
