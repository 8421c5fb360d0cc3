SELECT dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key, count(*) AS row_count,
       count(DISTINCT (revenue, units_sold)) AS distinct_rows,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM stored_fact
GROUP BY ALL
HAVING count(*) > 1
