WITH names AS (
    SELECT 'branch' AS dimension, branch_name AS member_name, batch_no FROM car_sales
    UNION ALL
    SELECT 'dealer', dealer_name, batch_no FROM car_sales
),
members AS (
    SELECT dimension, member_name, if(min(batch_no) <= 1, 1, 2) AS added_in_load
    FROM names
    WHERE member_name IS NOT NULL
    GROUP BY dimension, member_name
)
SELECT dimension, member_name,
       row_number() OVER (PARTITION BY dimension ORDER BY added_in_load, member_name) AS member_key,
       added_in_load
FROM members
