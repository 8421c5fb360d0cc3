SELECT * EXCLUDE (batch_no), min(batch_no) AS first_batch_no, count(*) AS copies
FROM car_sales
GROUP BY ALL
