SELECT *,
       string_split(model_id, '-')[1] AS model_category,
       string_split(model_id, '-')[2] AS model_name,
       revenue / nullif(units_sold, 0) AS revenue_per_unit_sold
FROM car_sales
