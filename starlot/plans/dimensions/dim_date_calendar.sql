WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
),
tallies AS (
    SELECT date_id,
           CASE WHEN sale_year BETWEEN 1900 AND 2100
                THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date,
           count(*) AS sales
    FROM current_sales
    WHERE date_id IS NOT NULL
    GROUP BY ALL
),
winners AS (
    SELECT date_id, sale_date, if(sale_date IS NULL, 0, sales) AS votes,
           sum(sales) OVER (PARTITION BY date_id)::BIGINT AS sale_count
    FROM tallies
    QUALIFY row_number() OVER (PARTITION BY date_id ORDER BY votes DESC, sale_date) = 1
)
SELECT row_number() OVER (ORDER BY date_id) AS dim_date_key, date_id,
       day(sale_date)::INT AS sale_day, month(sale_date)::INT AS sale_month,
       year(sale_date)::INT AS sale_year, votes, sale_count
FROM winners
