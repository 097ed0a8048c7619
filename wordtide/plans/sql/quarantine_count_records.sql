-- Distinct count records that cannot be decoded, with the first reason.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM count_records
)
SELECT DISTINCT topic, "partition", "offset",
       CASE WHEN key IS NULL THEN 'null_key' WHEN value IS NULL THEN 'null_value' ELSE 'bad_length' END AS reason
FROM recs WHERE key IS NULL OR value IS NULL OR octet_length(value) <> 8
