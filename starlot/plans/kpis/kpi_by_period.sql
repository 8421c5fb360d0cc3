WITH months AS (
    SELECT sale_year, sale_month,
           coalesce(sum(revenue), 0)::BIGINT AS revenue,
           coalesce(sum(units_sold), 0)::BIGINT AS units_sold
    FROM stored_fact
    JOIN stored_dim_date USING (dim_date_key)
    WHERE sale_year IS NOT NULL AND sale_month IS NOT NULL
    GROUP BY sale_year, sale_month
)
SELECT m.*,
       (sum(m.revenue) OVER year_to_date)::BIGINT AS ytd_revenue,
       (sum(m.units_sold) OVER year_to_date)::BIGINT AS ytd_units,
       p.revenue AS prior_year_revenue,
       CASE WHEN p.revenue > 0 THEN (m.revenue - p.revenue) / p.revenue END AS revenue_growth
FROM months m
LEFT JOIN months p ON p.sale_year = m.sale_year::BIGINT - 1 AND p.sale_month = m.sale_month
WINDOW year_to_date AS (PARTITION BY m.sale_year ORDER BY m.sale_month)
