SELECT source_name, high_mark AS old_mark, greatest(high_mark, max(modified_at)) AS new_mark,
       count(modified_at) FILTER (high_mark IS NULL OR modified_at > high_mark) AS extracted_rows
FROM car_sales
FULL JOIN load_marks USING (source_name)
GROUP BY source_name, high_mark
