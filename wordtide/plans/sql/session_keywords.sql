-- Keywords of runs of messages of one producer that are less than 4 seconds apart.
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
, gaps AS (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) >= 4000000, true) AS opens
  FROM msgs WHERE key IS NOT NULL AND value IS NOT NULL
  WINDOW w AS (PARTITION BY key ORDER BY ts, topic, "partition", "offset")
),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY key ORDER BY ts, topic, "partition", "offset"
                                  ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps
),
sessions AS (
  SELECT key, session, min(ts) AS session_start, max(ts) AS session_end FROM numbered GROUP BY key, session
),
counted AS (
  SELECT n.key, n.session, word, count(*) AS cnt
  FROM toks t JOIN numbered n USING (topic, "partition", "offset")
  WHERE word NOT IN ('a','all','am','and','are','as','at','be','do','for','has','have','he','her','him','in','is','it','of','on','shall','she','the','they','to','we','will','you') GROUP BY n.key, n.session, word HAVING count(*) > 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key, session ORDER BY cnt DESC, word) AS rank FROM counted)
SELECT key AS producer, session_start, session_end, rank, word, cnt
FROM ranked JOIN sessions USING (key, session) WHERE rank <= 1000
