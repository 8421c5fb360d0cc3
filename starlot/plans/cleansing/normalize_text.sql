WITH cleaned AS (
    SELECT DISTINCT feed_id,
           nullif(trim(regexp_replace(
               COLUMNS(['branch_id', 'dealer_id', 'model_id', 'dealer_name', 'remark']),
               '[ \t\r\n\xA0]+', ' ', 'g'
           ), ' '), '')
    FROM partner_feed
)
SELECT feed_id, upper(branch_id) AS branch_id, upper(dealer_id) AS dealer_id, model_id,
       dealer_name, lower(dealer_name) AS dealer_name_key, remark
FROM cleaned
