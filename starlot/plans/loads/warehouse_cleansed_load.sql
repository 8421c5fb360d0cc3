WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
),
squeezed AS (
    SELECT sale_ref, modified_at, batch_no, revenue, units_sold,
           trim(regexp_replace(COLUMNS('(.*_id|branch_name|dealer_name)'),
                               '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ') AS '\1'
    FROM current_sales
),
complete AS (
    SELECT * REPLACE (upper(branch_id) AS branch_id, upper(dealer_id) AS dealer_id,
                      upper(model_id) AS model_id, upper(date_id) AS date_id)
    FROM squeezed
    WHERE branch_id <> '' AND dealer_id <> '' AND model_id <> '' AND date_id <> ''
      AND revenue IS NOT NULL AND units_sold IS NOT NULL
),
branches AS (
    SELECT branch_id, last(branch_name ORDER BY modified_at, batch_no, sale_ref) AS name
    FROM complete WHERE branch_name <> '' GROUP BY branch_id
),
dealers AS (
    SELECT dealer_id, last(dealer_name ORDER BY modified_at, batch_no, sale_ref) AS name
    FROM complete WHERE dealer_name <> '' GROUP BY dealer_id
)
SELECT branch_id, dealer_id, model_id, date_id,
       branches.name AS branch_name, dealers.name AS dealer_name, city, sales_region, dealer_type,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM complete
LEFT JOIN branches USING (branch_id)
LEFT JOIN dealers USING (dealer_id)
LEFT JOIN branch_details USING (branch_id)
LEFT JOIN dealer_details USING (dealer_id)
GROUP BY ALL
