SELECT 'silver' AS layer, 'car_sales' AS table_name, 19 AS column_count, 0::BIGINT AS row_count,
       NULL::BIGINT AS max_key
UNION ALL
SELECT 'gold', 'dim_branch', 3, count(*), coalesce(max(dim_branch_key), 0) FROM stored_dim_branch
UNION ALL
SELECT 'gold', 'dim_dealer', 3, count(*), coalesce(max(dim_dealer_key), 0) FROM stored_dim_dealer
UNION ALL
SELECT 'gold', 'dim_model', 4, count(*), coalesce(max(dim_model_key), 0) FROM stored_dim_model
UNION ALL
SELECT 'gold', 'dim_date', 5, count(*), coalesce(max(dim_date_key), 0) FROM stored_dim_date
UNION ALL
SELECT 'gold', 'fact_sales', 6, count(*), NULL FROM stored_fact
