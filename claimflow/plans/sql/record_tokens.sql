-- Raw records exploded into positioned fields, trailing empty fields dropped.
WITH trimmed AS (
  SELECT record_id, regexp_replace(value, '(\^%~)+$', '') AS v FROM feed_records),
parts AS (
  SELECT record_id, string_split(v, '^%~') AS p FROM trimmed WHERE v <> '')
SELECT record_id, CAST(generate_subscripts(p, 1) AS INTEGER) AS position, unnest(p) AS token
FROM parts
