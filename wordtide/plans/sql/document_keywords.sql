-- Per file, words seen more than twice (no stop words), ranked, top 1000.
WITH fwords AS (
  SELECT path, unnest(list_filter(string_split(
           lower(regexp_replace(content, '[^a-zA-Z ]', '', 'g')), ' '), lambda x: x <> '')) AS word
  FROM text_files WHERE content IS NOT NULL
), fcounts AS (
  SELECT path, word, count(*) AS cnt FROM fwords
  WHERE word NOT IN ('a','all','am','and','are','as','at','be','do','for','has','have','he','her','him','in','is','it','of','on','shall','she','the','they','to','we','will','you') GROUP BY ALL HAVING count(*) > 2
), fboards AS (
  SELECT * FROM (
    SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY cnt DESC, word) AS BIGINT) AS rank, word, cnt
    FROM fcounts)
  WHERE rank <= 1000
), freports AS (
  SELECT f.path, coalesce(string_agg(b.word || ' ==> ' || b.cnt || chr(10), '' ORDER BY b.rank), '') AS report
  FROM text_files f LEFT JOIN fboards b ON b.path = f.path
  WHERE f.content IS NOT NULL GROUP BY f.path
)
SELECT path, rank, word, cnt FROM fboards
