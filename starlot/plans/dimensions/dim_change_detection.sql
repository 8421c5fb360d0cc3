WITH offered AS (
    SELECT 'branch' AS dimension, branch_id AS natural_id, branch_name AS name, * FROM car_sales
    UNION ALL
    SELECT 'dealer', dealer_id, dealer_name, * FROM car_sales
),
incoming AS (
    SELECT dimension, natural_id, true AS is_offered,
           first(name ORDER BY modified_at DESC, batch_no DESC, sale_ref DESC) AS incoming_name
    FROM offered
    WHERE natural_id IS NOT NULL
    GROUP BY dimension, natural_id
),
known (dimension, natural_id, surrogate_key, stored_name) AS (
    SELECT 'branch', branch_id, dim_branch_key, branch_name FROM stored_dim_branch
    UNION ALL
    SELECT 'dealer', dealer_id, dim_dealer_key, dealer_name FROM stored_dim_dealer
)
SELECT dimension, natural_id, surrogate_key, stored_name, incoming_name,
       CASE WHEN surrogate_key IS NULL THEN 'new'
            WHEN is_offered IS NULL THEN 'absent'
            WHEN stored_name IS NOT DISTINCT FROM incoming_name THEN 'unchanged'
            ELSE 'changed' END AS change_kind
FROM known
FULL JOIN incoming USING (dimension, natural_id)
