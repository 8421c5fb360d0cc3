WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
),
daily AS (
    SELECT dealer_id,
           CASE WHEN sale_year BETWEEN 1900 AND 2100
                THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date,
           coalesce(sum(revenue), 0)::BIGINT AS revenue,
           coalesce(sum(units_sold), 0)::BIGINT AS units_sold
    FROM current_sales
    GROUP BY ALL
)
SELECT *, (sum(revenue) OVER last_days)::BIGINT AS revenue_30d,
       (sum(units_sold) OVER last_days)::BIGINT AS units_30d
FROM daily
WHERE dealer_id IS NOT NULL AND sale_date IS NOT NULL
WINDOW last_days AS (PARTITION BY dealer_id ORDER BY sale_date RANGE INTERVAL 29 DAY PRECEDING)
