WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
),
years AS (
    SELECT dealer_id, sale_year, coalesce(sum(revenue), 0)::BIGINT AS total
    FROM current_sales
    WHERE dealer_id IS NOT NULL AND sale_year BETWEEN 1900 AND 2100
    GROUP BY dealer_id, sale_year
),
reported AS (
    SELECT dealer_id, sale_year FROM years
    UNION
    SELECT dealer_id, sale_year + 1 FROM years WHERE sale_year < (SELECT max(sale_year) FROM years)
)
SELECT r.*, coalesce(y.total, 0) AS revenue, coalesce(p.total, 0) AS prior_revenue,
       if(prior_revenue > 0, (revenue - prior_revenue) / prior_revenue, NULL) AS revenue_growth,
       CASE WHEN p.total IS NULL THEN 'started'
            WHEN y.total IS NULL THEN 'stopped'
            ELSE 'continuing' END AS activity
FROM reported r
LEFT JOIN years y ON y.dealer_id = r.dealer_id AND y.sale_year = r.sale_year
LEFT JOIN years p ON p.dealer_id = r.dealer_id AND p.sale_year = r.sale_year - 1
