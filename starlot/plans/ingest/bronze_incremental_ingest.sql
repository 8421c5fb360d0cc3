SELECT s.*
FROM car_sales s
LEFT JOIN load_marks m ON m.source_name = s.source_name
WHERE m.high_mark IS NULL OR s.modified_at > m.high_mark
