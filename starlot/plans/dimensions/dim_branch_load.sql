WITH members AS (
    SELECT branch_id,
           first(branch_name ORDER BY modified_at DESC, batch_no DESC, sale_ref DESC) AS name
    FROM car_sales
    WHERE branch_id IS NOT NULL
    GROUP BY branch_id
)
SELECT coalesce(
           s.dim_branch_key,
           (SELECT coalesce(max(dim_branch_key), 0) FROM stored_dim_branch)
               + row_number() OVER (PARTITION BY s.dim_branch_key IS NULL ORDER BY m.branch_id)
       ) AS dim_branch_key,
       coalesce(s.branch_id, m.branch_id) AS branch_id,
       if(m.branch_id IS NULL, s.branch_name, m.name) AS branch_name
FROM stored_dim_branch s
FULL JOIN members m ON m.branch_id = s.branch_id
