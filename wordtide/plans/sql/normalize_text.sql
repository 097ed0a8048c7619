-- Each distinct message's text: ASCII letters and spaces only, lower-cased.
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value
  FROM feed_messages
)
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN NULL ELSE lower(regexp_replace(regexp_replace(value::VARCHAR, '\\x[0-9A-F]{2}', '', 'g'),
                              '[^a-zA-Z ]', '', 'g')) END AS text
FROM msgs
