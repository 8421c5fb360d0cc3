WITH marked AS (
    SELECT *,
           (SELECT max(e.modified_at) FROM car_sales e
            WHERE e.source_name = s.source_name AND e.batch_no < s.batch_no) AS prior_mark,
           batch_no = min(batch_no) OVER (PARTITION BY source_name, sale_ref, modified_at)
               AS is_first_delivery
    FROM car_sales s
),
judged AS (
    SELECT *, modified_at <= prior_mark AS is_late, is_late AND is_first_delivery AS is_lost
    FROM marked
)
SELECT source_name, batch_no, count(*) AS row_count, prior_mark,
       count(*) FILTER (is_late) AS late_rows,
       count(DISTINCT (sale_ref, modified_at)) FILTER (is_lost) AS lost_versions,
       max((epoch_us(prior_mark) - epoch_us(modified_at)) // 1000000) FILTER (is_lost)
           AS max_lag_seconds
FROM judged
GROUP BY source_name, batch_no, prior_mark
