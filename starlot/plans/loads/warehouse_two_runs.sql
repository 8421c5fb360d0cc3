WITH first_run AS (SELECT * FROM car_sales WHERE batch_no <= 1),
second_run AS (
    SELECT * FROM car_sales s
    WHERE s.modified_at > (
        SELECT coalesce(max(f.modified_at), '-infinity') FROM first_run f
        WHERE f.source_name = s.source_name
    )
),
silvers AS (
    SELECT *
    FROM (
        SELECT 1 AS run, * FROM first_run
        UNION ALL
        SELECT 2, * FROM first_run
        UNION ALL
        SELECT 2, * FROM second_run
    )
    QUALIFY row_number() OVER (
        PARTITION BY run, sale_ref ORDER BY modified_at DESC, batch_no DESC
    ) = 1
),
dim_branch AS (
    SELECT branch_id, row_number() OVER (ORDER BY min(run), branch_id) AS dim_branch_key
    FROM silvers WHERE branch_id IS NOT NULL GROUP BY branch_id
),
dim_dealer AS (
    SELECT dealer_id, row_number() OVER (ORDER BY min(run), dealer_id) AS dim_dealer_key
    FROM silvers WHERE dealer_id IS NOT NULL GROUP BY dealer_id
),
dim_model AS (
    SELECT model_id, row_number() OVER (ORDER BY min(run), model_id) AS dim_model_key
    FROM silvers WHERE model_id IS NOT NULL GROUP BY model_id
),
dim_date AS (
    SELECT date_id, row_number() OVER (ORDER BY min(run), date_id) AS dim_date_key
    FROM silvers WHERE date_id IS NOT NULL GROUP BY date_id
)
SELECT branch_id, dealer_id, model_id, date_id,
       dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM silvers
LEFT JOIN dim_branch USING (branch_id)
LEFT JOIN dim_dealer USING (dealer_id)
LEFT JOIN dim_model USING (model_id)
LEFT JOIN dim_date USING (date_id)
WHERE run = 2
GROUP BY ALL
