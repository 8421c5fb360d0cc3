WITH dealers AS (
    SELECT dealer_id, dealer_name, count(f.dim_dealer_key) AS fact_rows,
           coalesce(sum(revenue), 0)::BIGINT AS revenue,
           coalesce(sum(units_sold), 0)::BIGINT AS units_sold
    FROM stored_dim_dealer d
    LEFT JOIN stored_fact f ON f.dim_dealer_key = d.dim_dealer_key
    GROUP BY d.dim_dealer_key, dealer_id, dealer_name
)
SELECT *, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM dealers
