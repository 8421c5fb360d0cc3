SELECT *
FROM car_sales
WHERE trim(branch_id, ' ') <> '' AND trim(dealer_id, ' ') <> '' AND trim(model_id, ' ') <> ''
  AND trim(date_id, ' ') <> '' AND revenue IS NOT NULL AND units_sold IS NOT NULL
