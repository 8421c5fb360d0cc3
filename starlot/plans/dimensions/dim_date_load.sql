WITH members AS (SELECT DISTINCT date_id FROM car_sales WHERE date_id IS NOT NULL)
SELECT coalesce(
           s.dim_date_key,
           (SELECT coalesce(max(dim_date_key), 0) FROM stored_dim_date)
               + row_number() OVER (PARTITION BY s.dim_date_key IS NULL ORDER BY m.date_id)
       ) AS dim_date_key,
       coalesce(s.date_id, m.date_id) AS date_id
FROM stored_dim_date s
FULL JOIN members m ON m.date_id = s.date_id
