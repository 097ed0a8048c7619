-- Occurrences of every non-stop word over all distinct messages.
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value
  FROM feed_messages
),
norm AS (
  -- a BLOB cast to VARCHAR spells each non-ASCII byte as \xHH (a backslash
  -- too), so dropping those escapes and then every non-letter keeps exactly
  -- the ASCII letters and spaces
  SELECT topic, "partition", "offset", ts,
         lower(regexp_replace(regexp_replace(value::VARCHAR, '\\x[0-9A-F]{2}', '', 'g'),
                              '[^a-zA-Z ]', '', 'g')) AS text
  FROM msgs WHERE value IS NOT NULL
),
toks AS (
  SELECT topic, "partition", "offset", ts,
         CAST(unnest(range(len(ws))) AS INTEGER) AS pos, unnest(ws) AS word
  FROM (SELECT *, list_filter(string_split(text, ' '), lambda x: x <> '') AS ws FROM norm)
)
SELECT word, count(*) AS cnt FROM toks WHERE word NOT IN ('a','all','am','and','are','as','at','be','do','for','has','have','he','her','him','in','is','it','of','on','shall','she','the','they','to','we','will','you') GROUP BY word
