SELECT *, revenue / nullif(units_sold, 0) AS revenue_per_unit_sold
FROM stored_fact
