WITH offered AS (
    SELECT 'branch' AS dimension, branch_id AS natural_id, branch_name AS label, * FROM car_sales
    UNION ALL
    SELECT 'dealer', dealer_id, dealer_name, * FROM car_sales
    UNION ALL
    SELECT 'model', model_id, string_split(model_id, '-')[1], * FROM car_sales
    UNION ALL
    SELECT 'date', date_id, NULL, * FROM car_sales
),
members AS (
    SELECT dimension, natural_id,
           first(label ORDER BY modified_at DESC, batch_no DESC, sale_ref DESC) AS label
    FROM offered
    WHERE natural_id IS NOT NULL
    GROUP BY dimension, natural_id
)
SELECT dimension, natural_id,
       row_number() OVER (PARTITION BY dimension ORDER BY natural_id) AS surrogate_key, label
FROM members
