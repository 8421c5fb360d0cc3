WITH members (dimension, key, is_used) AS (
    SELECT 'branch', dim_branch_key, dim_branch_key IN (SELECT dim_branch_key FROM stored_fact)
    FROM stored_dim_branch
    UNION ALL
    SELECT 'dealer', dim_dealer_key, dim_dealer_key IN (SELECT dim_dealer_key FROM stored_fact)
    FROM stored_dim_dealer
    UNION ALL
    SELECT 'model', dim_model_key, dim_model_key IN (SELECT dim_model_key FROM stored_fact)
    FROM stored_dim_model
    UNION ALL
    SELECT 'date', dim_date_key, dim_date_key IN (SELECT dim_date_key FROM stored_fact)
    FROM stored_dim_date
),
followed AS (
    SELECT *, lead(key) OVER (PARTITION BY dimension ORDER BY key) AS following_key FROM members
)
SELECT dimension, count(key) AS member_count, min(key) AS min_key, max(key) AS max_key,
       coalesce(max(key), 0) + 1 AS next_key,
       count(key) FILTER (following_key - 1 > key) AS gap_count,
       count(key) FILTER (is_used IS NOT TRUE) AS unused_members
FROM (VALUES ('branch'), ('dealer'), ('model'), ('date')) dimensions (dimension)
LEFT JOIN followed USING (dimension)
GROUP BY dimension
