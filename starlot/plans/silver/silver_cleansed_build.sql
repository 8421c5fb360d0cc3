WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
),
cleaned AS (
    SELECT sale_ref, revenue, units_sold, sale_year, sale_month, sale_day,
           nullif(trim(regexp_replace(COLUMNS('_id$|_name$'), '[ \t\r\n\xA0]+', ' ', 'g'), ' '), '')
    FROM current_sales
)
SELECT sale_ref, upper(branch_id) AS branch_id, upper(dealer_id) AS dealer_id, model_id, date_id,
       CASE WHEN sale_year BETWEEN 1900 AND 2100
            THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date,
       branch_name, dealer_name, product_name, revenue, units_sold,
       string_split(model_id, '-')[1] AS model_category,
       string_split(model_id, '-')[2] AS model_name,
       revenue / nullif(units_sold, 0) AS revenue_per_unit_sold
FROM cleaned
WHERE branch_id IS NOT NULL AND dealer_id IS NOT NULL AND model_id IS NOT NULL
  AND date_id IS NOT NULL AND revenue IS NOT NULL AND units_sold IS NOT NULL
