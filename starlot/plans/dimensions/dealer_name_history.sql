WITH flagged AS (
    SELECT *, dealer_name IS DISTINCT FROM lag(dealer_name) OVER history AS starts_run
    FROM (
        SELECT DISTINCT * FROM car_sales
        WHERE dealer_id IS NOT NULL AND trim(dealer_name, ' ') <> ''
    )
    WINDOW history AS (PARTITION BY dealer_id ORDER BY modified_at, batch_no, sale_ref)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER history AS version_no
    FROM flagged
    WINDOW history AS (PARTITION BY dealer_id ORDER BY modified_at, batch_no, sale_ref)
)
SELECT dealer_id, version_no, dealer_name, min(modified_at) AS valid_from,
       lead(min(modified_at)) OVER (PARTITION BY dealer_id ORDER BY version_no) AS valid_to,
       count(*) AS row_count
FROM numbered
GROUP BY dealer_id, version_no, dealer_name
