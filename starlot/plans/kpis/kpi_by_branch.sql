SELECT branch_id, branch_name, count(*) AS fact_rows,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
       sum(revenue) / nullif(sum(units_sold), 0) AS revenue_per_unit_sold,
       count(DISTINCT dim_dealer_key) AS dealer_count
FROM stored_fact
LEFT JOIN stored_dim_branch USING (dim_branch_key)
GROUP BY branch_id, branch_name
