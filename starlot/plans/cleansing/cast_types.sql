WITH messages AS (
    SELECT DISTINCT feed_id, trim(revenue_text, ' ') AS amount, trim(units_text, ' ') AS units,
           trim(sent_at_text, ' ') AS sent
    FROM partner_feed
),
zoned AS (
    SELECT *,
           if(sent[20] = '-', -1, 1)
               * coalesce(try_cast(sent[21:22] AS INT) * 60 + try_cast(sent[24:25] AS INT), 0)
               AS zone_minutes
    FROM messages
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(amount, '-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?')
                THEN try_cast(replace(amount, ',', '') AS DECIMAL(18, 2)) END AS revenue,
           CASE WHEN regexp_full_match(units, '-?[0-9]+') THEN try_cast(units AS INT) END
               AS units_sold,
           CASE WHEN regexp_full_match(sent, '\d{4}-\d\d-\d\d( .{8}|T.{8}(Z|[+-]\d\d:[0-5]\d))')
                     AND regexp_full_match(sent[12:19], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND sent[:4] BETWEEN '1900' AND '2100' AND abs(zone_minutes) <= 18 * 60
                THEN try_cast(sent[:19] AS TIMESTAMP) - to_minutes(zone_minutes) END AS sent_at
    FROM zoned
)
SELECT feed_id, revenue, units_sold, sent_at,
       concat_ws(',', if(amount <> '' AND revenue IS NULL, 'revenue', NULL),
                      if(units <> '' AND units_sold IS NULL, 'units_sold', NULL),
                      if(sent <> '' AND sent_at IS NULL, 'sent_at', NULL)) AS failed_columns
FROM typed
