WITH offered AS (
    SELECT 'branch' AS dimension, branch_id AS id, branch_name AS name, * FROM car_sales
    UNION ALL
    SELECT 'dealer', dealer_id, dealer_name, * FROM car_sales
),
merges AS (
    SELECT m.dimension, m.id, m.batch_no, min(o.batch_no) < m.batch_no AS was_known,
           first(o.name ORDER BY o.modified_at DESC, o.batch_no DESC, o.sale_ref DESC)
               FILTER (o.batch_no < m.batch_no) AS name_before,
           first(o.name ORDER BY o.modified_at DESC, o.batch_no DESC, o.sale_ref DESC) AS name_after
    FROM (SELECT DISTINCT dimension, id, batch_no FROM offered) m
    LEFT JOIN offered o ON o.dimension = m.dimension AND o.id = m.id AND o.batch_no <= m.batch_no
    GROUP BY m.dimension, m.id, m.batch_no
),
counts AS (
    SELECT dimension, batch_no,
           count(*) FILTER (NOT was_known) AS inserted_members,
           count(*) FILTER (was_known AND name_before IS DISTINCT FROM name_after)
               AS updated_members,
           count(*) FILTER (was_known AND name_before IS NOT DISTINCT FROM name_after)
               AS unchanged_members
    FROM merges
    GROUP BY dimension, batch_no
)
SELECT *,
       sum(inserted_members) OVER (PARTITION BY dimension ORDER BY batch_no)::BIGINT AS member_count
FROM counts
