WITH split AS (
    SELECT *,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
           ) AS fields
    FROM sales_file_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, 'Branch_ID,')
),
judged AS (
    SELECT *,
           CASE
               WHEN regexp_matches(line_text, '[\r\n]')
                    OR NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                   THEN 'quoting'
               WHEN len(fields) <> 12 THEN 'field_count'
               WHEN len(list_filter(
                   list_select(fields, [4, 5, 7, 8, 9]),
                   lambda f: f IS NOT NULL
                       AND (NOT regexp_full_match(f, '[+-]?[0-9]+') OR try_cast(f AS INT) IS NULL)
               )) > 0 THEN 'number'
           END AS reason
    FROM split
),
good AS (
    SELECT file_name, line_no, line_id,
           fields[1] AS branch_id, fields[2] AS dealer_id, fields[3] AS model_id,
           fields[4]::INT AS revenue, fields[5]::INT AS units_sold, fields[6] AS date_id,
           fields[11] AS dealer_name
    FROM judged
    WHERE reason IS NULL
),
history AS (
    SELECT * FROM car_sales
    QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY modified_at DESC, batch_no DESC) = 1
),
sales AS (
    SELECT * FROM history UNION ALL BY NAME SELECT * FROM good
),
dealers AS (
    SELECT dealer_id,
           last(dealer_name ORDER BY file_name NULLS FIRST, line_no, line_id,
                modified_at, batch_no, sale_ref) AS name
    FROM sales
    GROUP BY dealer_id
)
SELECT branch_id, dealer_id, model_id, date_id, dealers.name AS dealer_name,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
       sum(revenue) / nullif(sum(units_sold), 0) AS revenue_per_unit_sold
FROM sales
LEFT JOIN dealers USING (dealer_id)
GROUP BY ALL
