SELECT DISTINCT * EXCLUDE (batch_no) FROM car_sales
