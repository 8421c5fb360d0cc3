-- The counts and the unigram score. The trigram score is held against a dictionary model instead.
WITH id_bits AS (
    SELECT *, flatten([[CAST(ascii(digit) >> place & 1 AS BIGINT) FOR place IN range(8)]
                       FOR digit IN string_split(CAST(doc_id AS VARCHAR), '')]) AS bits
    FROM documents
), texts AS (
    -- CRC-32 bit by bit: 3988292384 is its reflected polynomial, and 4294967295 is all ones.
    SELECT doc_id,
           xor(list_reduce(bits, lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384),
                           4294967295), 4294967295) % 7 = 2 AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM id_bits
), tokens AS (
    -- A space, which is in no word, stands for the end of a text.
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c + 1), 0) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
