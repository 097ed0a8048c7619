-- One keyless record per readable, non-empty file: the UTF-8 bytes of its text.
WITH docs AS (
  SELECT path, CASE WHEN suffix(v, chr(10)) THEN v ELSE v || chr(10) END AS value
  FROM (SELECT path, regexp_replace(content, '\r\n?', chr(10), 'g') AS v
        FROM text_files WHERE content IS NOT NULL AND length(content) > 0)
)
SELECT NULL::BLOB AS key, encode(value) AS value FROM docs
