WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
),
dim_branch AS (
    SELECT branch_id, dim_branch_key FROM stored_dim_branch
    UNION ALL
    SELECT branch_id,
           row_number() OVER (ORDER BY branch_id)
               + greatest(0, (SELECT max(dim_branch_key) FROM stored_dim_branch),
                             (SELECT max(dim_branch_key) FROM stored_fact))
    FROM (SELECT branch_id FROM current_sales EXCEPT SELECT branch_id FROM stored_dim_branch)
    WHERE branch_id IS NOT NULL
),
dim_dealer AS (
    SELECT dealer_id, dim_dealer_key FROM stored_dim_dealer
    UNION ALL
    SELECT dealer_id,
           row_number() OVER (ORDER BY dealer_id)
               + greatest(0, (SELECT max(dim_dealer_key) FROM stored_dim_dealer),
                             (SELECT max(dim_dealer_key) FROM stored_fact))
    FROM (SELECT dealer_id FROM current_sales EXCEPT SELECT dealer_id FROM stored_dim_dealer)
    WHERE dealer_id IS NOT NULL
),
dim_model AS (
    SELECT model_id, dim_model_key FROM stored_dim_model
    UNION ALL
    SELECT model_id,
           row_number() OVER (ORDER BY model_id)
               + greatest(0, (SELECT max(dim_model_key) FROM stored_dim_model),
                             (SELECT max(dim_model_key) FROM stored_fact))
    FROM (SELECT model_id FROM current_sales EXCEPT SELECT model_id FROM stored_dim_model)
    WHERE model_id IS NOT NULL
),
dim_date AS (
    SELECT date_id, dim_date_key FROM stored_dim_date
    UNION ALL
    SELECT date_id,
           row_number() OVER (ORDER BY date_id)
               + greatest(0, (SELECT max(dim_date_key) FROM stored_dim_date),
                             (SELECT max(dim_date_key) FROM stored_fact))
    FROM (SELECT date_id FROM current_sales EXCEPT SELECT date_id FROM stored_dim_date)
    WHERE date_id IS NOT NULL
),
grains AS (
    SELECT dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM current_sales
    LEFT JOIN dim_branch USING (branch_id)
    LEFT JOIN dim_dealer USING (dealer_id)
    LEFT JOIN dim_model USING (model_id)
    LEFT JOIN dim_date USING (date_id)
    GROUP BY ALL
),
fact AS (
    SELECT * FROM grains
    UNION ALL
    SELECT * FROM stored_fact f
    WHERE NOT EXISTS (
        FROM grains s
        WHERE f.dim_branch_key IS NOT DISTINCT FROM s.dim_branch_key
          AND f.dim_dealer_key IS NOT DISTINCT FROM s.dim_dealer_key
          AND f.dim_model_key IS NOT DISTINCT FROM s.dim_model_key
          AND f.dim_date_key IS NOT DISTINCT FROM s.dim_date_key
    )
),
dealer_names AS (
    SELECT dealer_id,
           first(dealer_name ORDER BY modified_at DESC, batch_no DESC, sale_ref DESC) AS name
    FROM current_sales
    GROUP BY dealer_id
    UNION ALL
    SELECT dealer_id, dealer_name FROM stored_dim_dealer ANTI JOIN current_sales USING (dealer_id)
)
SELECT dealer_id, name AS dealer_name, count(*) AS fact_rows,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM fact
LEFT JOIN dim_dealer USING (dim_dealer_key)
LEFT JOIN dealer_names USING (dealer_id)
GROUP BY ALL
