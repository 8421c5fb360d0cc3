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
)
SELECT * EXCLUDE (file_name),
       string_split(model_id, '-')[1] AS model_category,
       string_split(model_id, '-')[2] AS model_name,
       revenue / nullif(units_sold, 0) AS revenue_per_unit_sold
FROM good
