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
)
SELECT line_id, file_name, line_no, line_text, reason FROM judged WHERE reason IS NOT NULL
