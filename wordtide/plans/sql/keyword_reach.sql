-- Different producers of each word per 4-second interval, and up to it.
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value, key
  FROM feed_messages
),
norm AS (
  -- a BLOB cast to VARCHAR spells each non-ASCII byte as \xHH (a backslash
  -- too), so dropping those escapes and then every non-letter keeps exactly
  -- the ASCII letters and spaces
  SELECT topic, "partition", "offset", ts, key,
         lower(regexp_replace(regexp_replace(value::VARCHAR, '\\x[0-9A-F]{2}', '', 'g'),
                              '[^a-zA-Z ]', '', 'g')) AS text
  FROM msgs WHERE value IS NOT NULL
),
toks AS (
  SELECT topic, "partition", "offset", ts, key,
         CAST(unnest(range(len(ws))) AS INTEGER) AS pos, unnest(ws) AS word
  FROM (SELECT *, list_filter(string_split(text, ' '), lambda x: x <> '') AS ws FROM norm)
)
, used AS (
  SELECT DISTINCT to_timestamp(floor(epoch(ts) / 4) * 4) AT TIME ZONE 'UTC' AS interval_start, word, key
  FROM toks WHERE key IS NOT NULL AND word NOT IN ('a','all','am','and','are','as','at','be','do','for','has','have','he','her','him','in','is','it','of','on','shall','she','the','they','to','we','will','you')
),
firsts AS (SELECT word, key, min(interval_start) AS first FROM used GROUP BY word, key),
news AS (SELECT word, first AS interval_start, count(*) AS new FROM firsts GROUP BY word, first),
here AS (SELECT interval_start, word, count(*) AS producers FROM used GROUP BY interval_start, word)
SELECT interval_start, word, producers,
       CAST(sum(coalesce(new, 0)) OVER (PARTITION BY word ORDER BY interval_start) AS BIGINT) AS producers_so_far
FROM here LEFT JOIN news USING (interval_start, word)
