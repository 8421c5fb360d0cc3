WITH bronze AS (SELECT * FROM car_sales WHERE batch_no <= 1),
marks AS (SELECT source_name, max(modified_at) AS mark FROM bronze GROUP BY source_name)
SELECT s.*, coalesce(s.modified_at <= m.mark, false) AS recovered
FROM car_sales s
LEFT JOIN marks m ON m.source_name = s.source_name
WHERE (m.mark IS NULL OR s.modified_at > m.mark - INTERVAL 7 DAY)
  AND NOT EXISTS (FROM bronze b WHERE b.sale_ref = s.sale_ref AND b.modified_at = s.modified_at)
QUALIFY row_number() OVER (PARTITION BY s.sale_ref, s.modified_at ORDER BY s.batch_no) = 1
