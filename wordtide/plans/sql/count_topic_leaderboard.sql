-- Per interval, the top 1000 peaks of the admitted, non-empty count records.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM count_records
),
dec AS (
  SELECT topic, "partition", "offset", "timestamp", decode(key) AS word,
         CAST(CASE WHEN v >= 9223372036854775808 THEN v - 18446744073709551616 ELSE v END AS BIGINT) AS cnt
  FROM (SELECT *, CAST(CAST('0x' || hex(value) AS UBIGINT) AS HUGEINT) AS v
        FROM recs WHERE key IS NOT NULL AND octet_length(value) = 8)
),
iv AS (
  SELECT *, to_timestamp(epoch_ms("timestamp") // 4000 * 4) AS interval_start FROM dec
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY interval_start ORDER BY "timestamp", "partition", "offset") AS n
  FROM iv
), admitted AS (
  SELECT * FROM numbered WHERE n <= 9001
  UNION ALL
  SELECT * EXCLUDE (m) FROM (
    SELECT *, row_number() OVER (PARTITION BY interval_start ORDER BY "timestamp", "partition", "offset") AS m
    FROM numbered WHERE n > 9001 AND cnt > 1)
  WHERE m <= 999
)
SELECT * FROM (
  SELECT interval_start,
         CAST(row_number() OVER (PARTITION BY interval_start ORDER BY cnt DESC, word) AS BIGINT) AS rank,
         word, cnt
  FROM (SELECT interval_start, word, max(cnt) AS cnt FROM admitted WHERE word <> '' GROUP BY ALL))
WHERE rank <= 1000
