WITH offenders (dimension, fact_key, revenue, units_sold) AS (
    SELECT 'branch', dim_branch_key, revenue, units_sold
    FROM stored_fact ANTI JOIN stored_dim_branch USING (dim_branch_key)
    UNION ALL
    SELECT 'dealer', dim_dealer_key, revenue, units_sold
    FROM stored_fact ANTI JOIN stored_dim_dealer USING (dim_dealer_key)
    UNION ALL
    SELECT 'model', dim_model_key, revenue, units_sold
    FROM stored_fact ANTI JOIN stored_dim_model USING (dim_model_key)
    UNION ALL
    SELECT 'date', dim_date_key, revenue, units_sold
    FROM stored_fact ANTI JOIN stored_dim_date USING (dim_date_key)
)
SELECT dimension, fact_key, if(fact_key IS NULL, 'null_key', 'orphan') AS problem,
       count(*) AS row_count, sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM offenders
GROUP BY dimension, fact_key
