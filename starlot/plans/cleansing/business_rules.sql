WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
),
dated AS (
    SELECT *,
           CASE WHEN sale_year BETWEEN 1900 AND 2100
                THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM current_sales
),
checked AS (
    SELECT sale_ref,
           coalesce(trim(branch_id, ' '), '') = '' OR coalesce(trim(dealer_id, ' '), '') = ''
               OR coalesce(trim(model_id, ' '), '') = ''
               OR coalesce(trim(date_id, ' '), '') = '' AS missing_id,
           coalesce(units_sold, 0) <= 0 AS bad_units,
           coalesce(revenue, 0) <= 0 AS bad_revenue,
           model_id IS NOT NULL AND NOT regexp_full_match(model_id, '[^-]+-[^-]+') AS bad_model,
           sale_date IS NULL AS bad_date,
           coalesce(sale_date > modified_at::DATE, false) AS future_date
    FROM dated
)
SELECT sale_ref,
       concat_ws(',', if(missing_id, 'missing_id', NULL), if(bad_units, 'bad_units', NULL),
                      if(bad_revenue, 'bad_revenue', NULL), if(bad_model, 'bad_model', NULL),
                      if(bad_date, 'bad_date', NULL), if(future_date, 'future_date', NULL)
       ) AS broken_rules,
       broken_rules = '' AS accepted
FROM checked
