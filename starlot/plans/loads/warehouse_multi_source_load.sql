WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
),
messages AS (
    SELECT DISTINCT feed_id, branch_id, dealer_id, model_id, trim(revenue_text, ' ') AS amount,
           trim(units_text, ' ') AS units, trim(sale_date_text, ' ') AS written
    FROM partner_feed
),
typed AS (
    SELECT 'database' AS origin, branch_id, dealer_id, model_id,
           try(make_date(sale_year, sale_month, sale_day)) AS sale_date,
           revenue::DECIMAL(18, 2) AS revenue, units_sold
    FROM current_sales
    UNION ALL
    SELECT 'feed', branch_id, dealer_id, model_id,
           CASE WHEN regexp_full_match(
                         written, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d{8}|\d\d-[A-Za-z]{3}-\d{4}')
                THEN try_strptime(written, ['%Y-%m-%d', '%d/%m/%Y', '%Y%m%d', '%d-%b-%Y'])::DATE
           END,
           CASE WHEN regexp_full_match(amount, '-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?')
                THEN try_cast(replace(amount, ',', '') AS DECIMAL(18, 2)) END,
           CASE WHEN regexp_full_match(units, '-?[0-9]+') THEN try_cast(units AS INT) END
    FROM messages
)
SELECT origin, upper(nullif(trim(branch_id, ' '), '')) AS branch_id,
       upper(trim(dealer_id, ' ')) AS dealer_id, upper(nullif(trim(model_id, ' '), '')) AS model_id,
       sale_date, count(*) AS sale_count,
       sum(revenue)::DECIMAL(28, 2) AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM typed
WHERE trim(dealer_id, ' ') <> '' AND revenue IS NOT NULL AND units_sold IS NOT NULL
  AND year(sale_date) BETWEEN 1900 AND 2100
GROUP BY ALL
