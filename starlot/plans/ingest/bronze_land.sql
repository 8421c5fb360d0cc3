SELECT batch_no, count(*) AS row_count, count(DISTINCT sale_ref) AS sale_count,
       min(modified_at) AS first_modified_at, max(modified_at) AS last_modified_at,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM car_sales
GROUP BY batch_no
