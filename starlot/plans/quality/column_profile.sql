WITH texts AS (
    SELECT batch_no, column_name, cell
    FROM car_sales UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        branch_id, dealer_id, model_id, date_id, branch_name, dealer_name, product_name
    ))
),
numbers AS (
    SELECT batch_no, column_name, cell
    FROM car_sales UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        revenue, units_sold, sale_day, sale_month, sale_year
    ))
)
SELECT batch_no, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(DISTINCT cell) AS distinct_count,
       min(length(cell)) AS min_size, max(length(cell)) AS max_size
FROM texts
GROUP BY batch_no, column_name
UNION ALL
SELECT batch_no, column_name, count(*), count(*) - count(cell), 0, count(DISTINCT cell),
       min(cell), max(cell)
FROM numbers
GROUP BY batch_no, column_name
