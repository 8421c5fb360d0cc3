SELECT 'branch' AS dimension, branch_id AS natural_id, branch_name AS label FROM car_sales
UNION
SELECT 'dealer', dealer_id, dealer_name FROM car_sales
UNION
SELECT 'model', model_id, string_split(model_id, '-')[1] FROM car_sales
UNION
SELECT 'date', date_id, NULL FROM car_sales
