SELECT *, count(DISTINCT modified_at) OVER (PARTITION BY sale_ref) AS version_count
FROM car_sales
QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
