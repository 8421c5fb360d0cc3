WITH RECURSIVE current_sales AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
),
owned (dealer_id, top_dealer_id, owner_depth) AS (
    SELECT dealer_id, dealer_id, 0
    FROM dealer_details d
    WHERE NOT EXISTS (FROM dealer_details p WHERE p.dealer_id = d.parent_dealer_id)
    UNION ALL
    SELECT d.dealer_id, o.top_dealer_id, o.owner_depth + 1
    FROM dealer_details d
    JOIN owned o ON o.dealer_id = d.parent_dealer_id
),
totals AS (SELECT dealer_id, sum(revenue) AS total FROM current_sales GROUP BY dealer_id)
SELECT dealer_id, top_dealer_id, owner_depth, coalesce(total, 0)::BIGINT AS own_revenue,
       CASE WHEN top_dealer_id IS NOT NULL
            THEN sum(coalesce(total, 0)) OVER (PARTITION BY top_dealer_id)::BIGINT
       END AS group_revenue
FROM dealer_details
LEFT JOIN owned USING (dealer_id)
LEFT JOIN totals USING (dealer_id)
