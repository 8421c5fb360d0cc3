WITH first_run AS (SELECT * FROM car_sales WHERE batch_no <= 1),
marks AS (SELECT source_name, max(modified_at) AS mark FROM first_run GROUP BY source_name),
second_run AS (
    SELECT s.*
    FROM car_sales s
    LEFT JOIN marks m ON m.source_name = s.source_name
    WHERE (m.mark IS NULL OR s.modified_at > m.mark - INTERVAL 7 DAY)
      AND NOT EXISTS (
          FROM first_run f WHERE f.sale_ref = s.sale_ref AND f.modified_at = s.modified_at
      )
    QUALIFY row_number() OVER (PARTITION BY s.sale_ref, s.modified_at ORDER BY s.batch_no) = 1
),
current_sales AS (
    SELECT * FROM (FROM first_run UNION ALL FROM second_run)
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
)
SELECT branch_id, dealer_id, model_id, date_id,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM current_sales
GROUP BY ALL
