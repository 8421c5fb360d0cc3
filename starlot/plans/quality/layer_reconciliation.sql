WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
),
source AS (
    SELECT date_id, count(*) AS row_count,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM current_sales
    GROUP BY date_id
),
fact AS (
    SELECT date_id, count(*) AS row_count,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM stored_fact
    LEFT JOIN stored_dim_date USING (dim_date_key)
    GROUP BY date_id
)
SELECT coalesce(s.date_id, f.date_id) AS date_id,
       coalesce(s.row_count, 0) AS source_rows, coalesce(f.row_count, 0) AS fact_rows,
       coalesce(s.revenue, 0) AS source_revenue, coalesce(f.revenue, 0) AS fact_revenue,
       coalesce(s.units_sold, 0) AS source_units, coalesce(f.units_sold, 0) AS fact_units,
       CASE WHEN fact_rows = 0 THEN 'source_only'
            WHEN source_rows = 0 THEN 'fact_only'
            WHEN source_rows = fact_rows AND source_revenue = fact_revenue
                 AND source_units = fact_units THEN 'equal'
            ELSE 'differs' END AS outcome
FROM source s
FULL JOIN fact f ON f.date_id IS NOT DISTINCT FROM s.date_id
