WITH RECURSIVE uses (dealer_id, name) AS (
    SELECT DISTINCT upper(trim(dealer_id, ' ')),
           lower(nullif(trim(regexp_replace(dealer_name, '[ \t\r\n\xA0]+', ' ', 'g'), ' '), ''))
    FROM car_sales
    WHERE trim(dealer_id, ' ') <> ''
),
reached (dealer_id, other_id) AS (
    SELECT DISTINCT dealer_id, dealer_id FROM uses
    UNION
    SELECT r.dealer_id, b.dealer_id
    FROM reached r
    JOIN uses a ON a.dealer_id = r.other_id
    JOIN uses b ON b.name = a.name
)
SELECT dealer_id, min(other_id) AS group_id,
       count(*) OVER (PARTITION BY min(other_id)) AS group_size
FROM reached
GROUP BY dealer_id
