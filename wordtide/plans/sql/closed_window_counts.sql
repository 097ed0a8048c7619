-- On-time window counts of windows closed by the newest record.
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value
  FROM feed_messages
),
timed AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM msgs
),
tnorm AS (
  SELECT ts, stream_time, lower(regexp_replace(regexp_replace(value::VARCHAR, '\\x[0-9A-F]{2}', '', 'g'),
                              '[^a-zA-Z ]', '', 'g')) AS text
  FROM timed WHERE value IS NOT NULL
), ttoks AS (
  SELECT ts, stream_time, unnest(list_filter(string_split(text, ' '), lambda x: x <> '')) AS word FROM tnorm
), ontime AS (
  SELECT to_timestamp(epoch_ms(ts) // 1000 - k) AS window_start,
         to_timestamp(epoch_ms(ts) // 1000 - k + 4) AS window_end, word, count(*) AS cnt
  FROM ttoks, range(4) AS hops(k)
  WHERE stream_time IS NULL OR epoch_ms(stream_time) < (epoch_ms(ts) // 1000 - k + 5) * 1000
  GROUP BY ALL
), closed AS (
  SELECT * FROM ontime
  WHERE window_end + INTERVAL 1 SECOND <= (SELECT max("timestamp") FROM feed_messages)
)
SELECT window_start, window_end, word, cnt FROM closed
