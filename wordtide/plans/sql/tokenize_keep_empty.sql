-- Tokens of a split on runs of spaces that keeps a leading empty token.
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
)
SELECT topic, "partition", "offset", CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT topic, "partition", "offset",
             CASE WHEN text = '' THEN ['']
                  WHEN rtrim(text) = '' THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(rtrim(text), ' +') END AS t
      FROM norm)
