WITH members AS (
    SELECT dealer_id,
           first(dealer_name ORDER BY modified_at DESC, batch_no DESC, sale_ref DESC) AS name
    FROM car_sales
    WHERE dealer_id IS NOT NULL
    GROUP BY dealer_id
)
SELECT coalesce(
           s.dim_dealer_key,
           (SELECT coalesce(max(dim_dealer_key), 0) FROM stored_dim_dealer)
               + row_number() OVER (PARTITION BY s.dim_dealer_key IS NULL ORDER BY m.dealer_id)
       ) AS dim_dealer_key,
       coalesce(s.dealer_id, m.dealer_id) AS dealer_id,
       if(m.dealer_id IS NULL, s.dealer_name, m.name) AS dealer_name
FROM stored_dim_dealer s
FULL JOIN members m ON m.dealer_id = s.dealer_id
