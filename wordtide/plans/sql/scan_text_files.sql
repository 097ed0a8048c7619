-- Readable, non-empty files with CRLF and CR made LF and a final LF added.
WITH docs AS (
  SELECT path, CASE WHEN suffix(v, chr(10)) THEN v ELSE v || chr(10) END AS value
  FROM (SELECT path, regexp_replace(content, '\r\n?', chr(10), 'g') AS v
        FROM text_files WHERE content IS NOT NULL AND length(content) > 0)
)
SELECT path, value FROM docs
