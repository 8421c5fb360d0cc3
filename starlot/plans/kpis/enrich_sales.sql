WITH current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
)
SELECT sale_ref, s.branch_id, s.dealer_id, revenue, units_sold, city, sales_region, opened_on,
       dealer_type, parent_dealer_id,
       b.branch_id IS NOT NULL AS branch_found, d.dealer_id IS NOT NULL AS dealer_found
FROM current_sales s
LEFT JOIN branch_details b ON b.branch_id = s.branch_id
LEFT JOIN dealer_details d ON d.dealer_id = s.dealer_id
