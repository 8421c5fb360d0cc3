WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
),
branches AS (
    SELECT branch_id, sum(revenue)::BIGINT AS revenue
    FROM current_sales
    WHERE branch_id IS NOT NULL
    GROUP BY branch_id
)
SELECT *, row_number() OVER greatest_first AS branch_rank,
       (sum(revenue) OVER greatest_first)::BIGINT AS cumulative_revenue,
       sum(revenue) OVER greatest_first / sum(revenue) OVER () AS cumulative_share
FROM branches
WHERE revenue > 0
WINDOW greatest_first AS (ORDER BY revenue DESC, branch_id)
