-- Each interval's leaderboard as a plain and a ranked 'word ==> count' report.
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
boards AS (
  SELECT * FROM (
    SELECT interval_start,
           CAST(row_number() OVER (PARTITION BY interval_start ORDER BY cnt DESC, word) AS BIGINT) AS rank,
           word, cnt
    FROM (SELECT interval_start, word, max(cnt) AS cnt FROM iv WHERE word <> '' GROUP BY ALL))
  WHERE rank <= 1000
)
SELECT interval_start,
       string_agg(word || ' ==> ' || cnt || chr(10), '' ORDER BY rank) AS report,
       string_agg(rank || ' ' || word || ' ==> ' || cnt || chr(10), '' ORDER BY rank) AS ranked
FROM boards GROUP BY interval_start
