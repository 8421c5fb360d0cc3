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
    SELECT file_name, fields[1] AS branch_id, fields[2] AS dealer_id, fields[3] AS model_id,
           fields[4]::INT AS revenue, fields[5]::INT AS units_sold, fields[6] AS date_id,
           fields[7]::INT AS sale_day, fields[8]::INT AS sale_month, fields[9]::INT AS sale_year,
           fields[10] AS branch_name, fields[11] AS dealer_name, fields[12] AS product_name
    FROM judged
    WHERE reason IS NULL
),
dim_branch AS (
    SELECT branch_id, dim_branch_key FROM stored_dim_branch
    UNION ALL
    SELECT branch_id,
           row_number() OVER (ORDER BY branch_id)
               + (SELECT coalesce(max(dim_branch_key), 0) FROM stored_dim_branch)
    FROM (SELECT branch_id FROM good EXCEPT SELECT branch_id FROM stored_dim_branch)
    WHERE branch_id IS NOT NULL
),
dim_dealer AS (
    SELECT dealer_id, dim_dealer_key FROM stored_dim_dealer
    UNION ALL
    SELECT dealer_id,
           row_number() OVER (ORDER BY dealer_id)
               + (SELECT coalesce(max(dim_dealer_key), 0) FROM stored_dim_dealer)
    FROM (SELECT dealer_id FROM good EXCEPT SELECT dealer_id FROM stored_dim_dealer)
    WHERE dealer_id IS NOT NULL
),
dim_model AS (
    SELECT model_id, dim_model_key FROM stored_dim_model
    UNION ALL
    SELECT model_id,
           row_number() OVER (ORDER BY model_id)
               + (SELECT coalesce(max(dim_model_key), 0) FROM stored_dim_model)
    FROM (SELECT model_id FROM good EXCEPT SELECT model_id FROM stored_dim_model)
    WHERE model_id IS NOT NULL
),
dim_date AS (
    SELECT date_id, dim_date_key FROM stored_dim_date
    UNION ALL
    SELECT date_id,
           row_number() OVER (ORDER BY date_id)
               + (SELECT coalesce(max(dim_date_key), 0) FROM stored_dim_date)
    FROM (SELECT date_id FROM good EXCEPT SELECT date_id FROM stored_dim_date)
    WHERE date_id IS NOT NULL
),
grains AS (
    SELECT branch_id, dealer_id, model_id, date_id,
           dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key,
           sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM good
    LEFT JOIN dim_branch USING (branch_id)
    LEFT JOIN dim_dealer USING (dealer_id)
    LEFT JOIN dim_model USING (model_id)
    LEFT JOIN dim_date USING (date_id)
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM stored_fact f
        WHERE f.dim_branch_key IS NOT DISTINCT FROM s.dim_branch_key
          AND f.dim_dealer_key IS NOT DISTINCT FROM s.dim_dealer_key
          AND f.dim_model_key IS NOT DISTINCT FROM s.dim_model_key
          AND f.dim_date_key IS NOT DISTINCT FROM s.dim_date_key) AS replaced_rows
FROM grains s
