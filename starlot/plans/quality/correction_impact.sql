WITH offers AS (
    SELECT sale_ref, batch_no, modified_at, [branch_id, dealer_id, model_id, date_id] AS ids,
           coalesce(revenue, 0)::BIGINT AS revenue
    FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref, batch_no ORDER BY modified_at DESC) = 1
),
compared AS (
    SELECT o.*, h.modified_at AS held_at, h.ids AS held_ids, h.revenue AS held_revenue
    FROM offers o
    LEFT JOIN offers h ON h.sale_ref = o.sale_ref AND h.batch_no < o.batch_no
    QUALIFY row_number() OVER (
        PARTITION BY o.sale_ref, o.batch_no ORDER BY h.modified_at DESC, h.batch_no DESC
    ) = 1
)
SELECT batch_no,
       count(*) FILTER (held_at IS NULL) AS added_sales,
       count(*) FILTER (modified_at > held_at) AS corrected_sales,
       count(*) FILTER (modified_at > held_at AND ids IS DISTINCT FROM held_ids) AS moved_sales,
       count(*) FILTER (modified_at <= held_at) AS repeated_sales,
       coalesce(sum(revenue) FILTER (held_at IS NULL), 0)::BIGINT AS added_revenue,
       coalesce(sum(revenue - held_revenue) FILTER (modified_at >= held_at), 0)::BIGINT
           AS restated_revenue
FROM compared
GROUP BY batch_no
