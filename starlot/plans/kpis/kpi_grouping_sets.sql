SELECT CASE WHEN grouping(branch_id) = 0 THEN 'branch'
            WHEN grouping(dealer_id) = 0 THEN 'dealer'
            WHEN grouping(model_id) = 0 THEN 'model'
            WHEN grouping(sale_year) = 0 THEN 'year'
            ELSE 'total' END AS breakdown,
       branch_id, dealer_id, model_id, sale_year, count(*) AS fact_rows,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
       sum(revenue) / nullif(sum(units_sold), 0) AS revenue_per_unit_sold
FROM stored_fact
LEFT JOIN stored_dim_branch USING (dim_branch_key)
LEFT JOIN stored_dim_dealer USING (dim_dealer_key)
LEFT JOIN stored_dim_model USING (dim_model_key)
LEFT JOIN stored_dim_date USING (dim_date_key)
GROUP BY GROUPING SETS ((branch_id), (dealer_id), (model_id), (sale_year), ())
