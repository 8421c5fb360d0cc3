SELECT source_name, batch_no, count(*) AS row_count, count(DISTINCT sale_ref) AS sale_count,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
       max(modified_at) AS high_mark
FROM car_sales
GROUP BY source_name, batch_no
