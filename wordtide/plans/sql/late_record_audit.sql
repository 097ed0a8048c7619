-- Records with a value that were late for some of their windows.
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value
  FROM feed_messages
),
timed AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM msgs
)
SELECT * FROM (
  SELECT topic, "partition", "offset", ts AS "timestamp", stream_time,
         CAST((SELECT count(*) FROM range(4) AS hops(k)
               WHERE epoch_ms(stream_time) >= (epoch_ms(ts) // 1000 - k + 5) * 1000) AS INTEGER) AS missed
  FROM timed WHERE value IS NOT NULL)
WHERE missed > 0
