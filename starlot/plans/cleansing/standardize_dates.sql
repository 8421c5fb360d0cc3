WITH messages AS (SELECT DISTINCT feed_id, trim(sale_date_text, ' ') AS written FROM partner_feed),
attempts AS (
    SELECT *,
           CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d') THEN 'iso'
                WHEN regexp_full_match(written, '\d\d/\d\d/\d{4}') THEN 'slash'
                WHEN regexp_full_match(written, '\d{8}') THEN 'compact'
                WHEN regexp_full_match(written, '\d\d-[A-Za-z]{3}-\d{4}') THEN 'month_name'
           END AS layout,
           try_strptime(written, ['%Y-%m-%d', '%d/%m/%Y', '%Y%m%d', '%d-%b-%Y'])::DATE AS parsed
    FROM messages
),
dated AS (
    SELECT *,
           if(layout IS NOT NULL AND year(parsed) BETWEEN 1900 AND 2100, parsed, NULL) AS sale_date
    FROM attempts
)
SELECT feed_id, sale_date, day(sale_date)::INT AS sale_day, month(sale_date)::INT AS sale_month,
       year(sale_date)::INT AS sale_year,
       CASE WHEN coalesce(written, '') = '' THEN 'missing'
            WHEN sale_date IS NULL THEN 'invalid'
            ELSE layout END AS date_status
FROM dated
