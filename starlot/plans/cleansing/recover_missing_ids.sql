WITH sellers AS (
    SELECT 'branch' AS dimension, branch_id AS id, branch_name AS name, * FROM car_sales
    UNION ALL
    SELECT 'dealer', dealer_id, dealer_name, * FROM car_sales
),
cleaned AS (
    SELECT dimension, sale_ref, upper(nullif(trim(id, ' '), '')) AS id,
           lower(nullif(trim(regexp_replace(name, '[ \t\r\n\xA0]+', ' ', 'g'), ' '), '')) AS name,
           row_number() OVER (
               PARTITION BY dimension, sale_ref ORDER BY modified_at DESC, batch_no DESC
           ) = 1 AS is_current
    FROM sellers
),
pairs AS (SELECT DISTINCT dimension, name, id FROM cleaned WHERE id IS NOT NULL)
SELECT s.dimension, s.sale_ref, count(p.id) AS candidate_count,
       CASE WHEN count(p.id) = 1 THEN min(p.id) END AS recovered_id
FROM cleaned s
LEFT JOIN pairs p ON p.dimension = s.dimension AND p.name = s.name
WHERE s.is_current AND s.id IS NULL
GROUP BY s.dimension, s.sale_ref
