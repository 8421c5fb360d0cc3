WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents
          UNION ALL BY NAME
          SELECT CAST(item_id AS VARCHAR) AS item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest(list_transform(range(1, len(words) - width + 2),
                                 lambda place: words[place:place + width - 1])) AS spelled
    FROM texts
    WHERE item_id IS NOT NULL AND len(words) > 0
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts
    WHERE doc_id IS NOT NULL
), stretches AS (
    SELECT doc_id, place, list(word) OVER ten AS onward
    FROM words
    WINDOW ten AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM (SELECT *, onward[:width] AS spelled FROM stretches, (SELECT DISTINCT width FROM windows))
    JOIN windows USING (width, spelled)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS hit_words, list_sort(list(DISTINCT item_id)) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
