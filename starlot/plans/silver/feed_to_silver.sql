WITH messages AS (
    SELECT DISTINCT feed_id, upper(nullif(trim(dealer_id, ' '), '')) AS dealer_id,
           nullif(trim(product_name, ' '), '') AS make, trim(revenue_text, ' ') AS amount,
           trim(units_text, ' ') AS units, trim(sale_date_text, ' ') AS written
    FROM partner_feed
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(amount, '-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?')
                THEN try_cast(replace(amount, ',', '') AS DECIMAL(18, 2)) END AS revenue,
           CASE WHEN regexp_full_match(units, '-?[0-9]+') THEN try_cast(units AS INT) END
               AS units_sold,
           CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d') THEN 'iso'
                WHEN regexp_full_match(written, '\d\d/\d\d/\d{4}') THEN 'slash'
                WHEN regexp_full_match(written, '\d{8}') THEN 'compact'
                WHEN regexp_full_match(written, '\d\d-[A-Za-z]{3}-\d{4}') THEN 'month_name'
           END AS layout,
           try_strptime(written, ['%Y-%m-%d', '%d/%m/%Y', '%Y%m%d', '%d-%b-%Y'])::DATE AS parsed
    FROM messages
)
SELECT feed_id, dealer_id,
       coalesce((SELECT min(standard_name) FROM product_aliases
                 WHERE lower(trim(spelling, ' ')) = lower(make)), make) AS product_name,
       parsed AS sale_date, revenue, units_sold
FROM typed
WHERE dealer_id IS NOT NULL AND revenue IS NOT NULL AND units_sold IS NOT NULL
  AND layout IS NOT NULL AND year(parsed) BETWEEN 1900 AND 2100
