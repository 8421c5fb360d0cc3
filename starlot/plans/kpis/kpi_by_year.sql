SELECT sale_year, count(*) AS fact_rows,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
       count(DISTINCT branch_id) AS branch_count,
       count(DISTINCT dealer_id) AS dealer_count,
       sum(revenue) / nullif(sum(units_sold), 0) AS revenue_per_unit_sold
FROM stored_fact
LEFT JOIN stored_dim_date USING (dim_date_key)
LEFT JOIN stored_dim_branch USING (dim_branch_key)
LEFT JOIN stored_dim_dealer USING (dim_dealer_key)
GROUP BY sale_year
