WITH members AS (
    SELECT DISTINCT model_id,
           string_split(model_id, '-')[1] AS model_category,
           string_split(model_id, '-')[2] AS model_name
    FROM car_sales
    WHERE model_id IS NOT NULL
)
SELECT coalesce(
           s.dim_model_key,
           (SELECT coalesce(max(dim_model_key), 0) FROM stored_dim_model)
               + row_number() OVER (PARTITION BY s.dim_model_key IS NULL ORDER BY m.model_id)
       ) AS dim_model_key,
       coalesce(s.model_id, m.model_id) AS model_id,
       if(m.model_id IS NULL, s.model_category, m.model_category) AS model_category,
       if(m.model_id IS NULL, s.model_name, m.model_name) AS model_name
FROM stored_dim_model s
FULL JOIN members m ON m.model_id = s.model_id
