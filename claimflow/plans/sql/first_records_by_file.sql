WITH first AS (
    SELECT file_name, string_split(regexp_replace(value, '(\^%~)+$', ''), '^%~') AS tokens
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY line_no, record_id) AS n
          FROM feed_records) WHERE n = 1
)
SELECT file_name, CAST(position AS INTEGER) AS position, tokens[position] AS token
FROM (SELECT *, UNNEST(range(1, LEN(tokens) + 1)) AS position FROM first WHERE tokens <> [''])
