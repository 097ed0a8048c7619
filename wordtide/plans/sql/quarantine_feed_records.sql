-- Records with a null, empty or non-UTF-8 value, or delivered more than once.
WITH recs AS (
  SELECT topic, "partition", "offset", count(*) AS copies, any_value(value) AS value
  FROM feed_messages GROUP BY ALL
)
SELECT * FROM (
  SELECT topic, "partition", "offset",
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN octet_length(value) = 0 THEN 'empty_value'
              WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
              WHEN copies > 1 THEN 'redelivered' END AS reason,
         copies
  FROM recs)
WHERE reason IS NOT NULL
