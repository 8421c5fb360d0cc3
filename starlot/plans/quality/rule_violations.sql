WITH dated AS (
    SELECT *,
           CASE WHEN sale_year BETWEEN 1900 AND 2100
                THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM car_sales
),
checked AS (
    SELECT batch_no,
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
SELECT batch_no, rule_name, count(*) AS checked_rows, count(*) FILTER (broken) AS violations,
       violations / checked_rows AS violation_rate
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (batch_no)) INTO NAME rule_name VALUE broken)
GROUP BY batch_no, rule_name
