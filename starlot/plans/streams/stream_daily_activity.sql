SELECT source_name, modified_at::DATE AS activity_date, count(*) AS row_count,
       count(*) FILTER (
           branch_id IS NULL OR dealer_id IS NULL OR model_id IS NULL OR date_id IS NULL
           OR revenue IS NULL OR units_sold IS NULL
       ) AS incomplete_rows,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM car_sales
GROUP BY ALL
