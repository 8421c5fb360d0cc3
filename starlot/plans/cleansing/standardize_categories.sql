WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
),
matched AS (
    SELECT sale_ref, product_name, nullif(trim(product_name, ' '), '') AS make,
           (SELECT min(standard_name) FROM product_aliases
            WHERE lower(trim(spelling, ' ')) = lower(nullif(trim(product_name, ' '), ''))) AS alias
    FROM current_sales
)
SELECT sale_ref, product_name, coalesce(alias, make) AS standard_name,
       CASE WHEN make IS NULL THEN 'missing'
            WHEN alias IS NULL THEN 'unmapped'
            ELSE 'mapped' END AS match_status
FROM matched
