WITH variants AS (
    SELECT 'branch' AS dimension, branch_id AS natural_id, count(*) AS copies
    FROM car_sales GROUP BY branch_id, branch_name
    UNION ALL
    SELECT 'dealer', dealer_id, count(*) FROM car_sales GROUP BY dealer_id, dealer_name
    UNION ALL
    SELECT 'model', model_id, count(*) FROM car_sales GROUP BY model_id, product_name
    UNION ALL
    SELECT 'date', date_id, count(*)
    FROM car_sales GROUP BY date_id, sale_day, sale_month, sale_year
)
SELECT dimension, natural_id, count(*) AS variant_count, sum(copies)::BIGINT AS row_count,
       (sum(copies) - max(copies))::BIGINT AS minority_rows
FROM variants
WHERE natural_id IS NOT NULL
GROUP BY dimension, natural_id
HAVING count(*) > 1
