-- Decoded count records without the empty word.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM count_records
),
dec AS (
  SELECT topic, "partition", "offset", "timestamp", decode(key) AS word,
         CAST(CASE WHEN v >= 9223372036854775808 THEN v - 18446744073709551616 ELSE v END AS BIGINT) AS cnt
  FROM (SELECT *, CAST(CAST('0x' || hex(value) AS UBIGINT) AS HUGEINT) AS v
        FROM recs WHERE key IS NOT NULL AND octet_length(value) = 8)
)
SELECT topic, "partition", "offset", "timestamp", word, cnt FROM dec WHERE word <> ''
