-- Each word's most recent count record; null values delete, bad lengths give nothing.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM count_records
)
SELECT word, CAST(CASE WHEN v >= 9223372036854775808 THEN v - 18446744073709551616 ELSE v END AS BIGINT) AS cnt,
       "timestamp"
FROM (
  SELECT decode(key) AS word, value, "timestamp",
         CAST(CAST('0x' || hex(value) AS UBIGINT) AS HUGEINT) AS v,
         row_number() OVER (PARTITION BY decode(key) ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS n
  FROM recs WHERE key IS NOT NULL)
WHERE n = 1 AND value IS NOT NULL AND octet_length(value) = 8
