SELECT *
FROM car_sales
WHERE regexp_full_match(date_id, 'DT[0-9]{1,9}')
  AND try_cast(date_id[3:] AS INT) > (
      SELECT coalesce(max(try_cast(date_id[3:] AS INT)), -1)
      FROM stored_dim_date
      WHERE regexp_full_match(date_id, 'DT[0-9]{1,9}')
  )
