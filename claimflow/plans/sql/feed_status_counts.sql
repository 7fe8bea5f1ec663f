-- Records, accepted, rejected and skipped per delivered file and feed.
WITH split_records AS (
  SELECT *, string_split(value, '^%~') AS f,
         -- A date, optionally with hour and minute, seconds and milliseconds.
         [regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}([^0-9]?([01][0-9]|2[0-3])[^0-9]?[0-5][0-9]([^0-9]?[0-5][0-9])?([^0-9]?[0-9]{3})?)?')
          FOR x IN string_split(value, '^%~')] AS is_date
  FROM feed_records),
c_eligibility AS (
  SELECT *, CASE WHEN regexp_full_match(value, '[ \t\r\n]*') THEN 'skipped'
                 WHEN len(f) < 38 THEN 'short'
                 WHEN (f[10] = '' OR (is_date[10] AND TRY_CAST(substr(f[10], 1, 10) AS DATE) IS NOT NULL))
         AND (f[24] = '' OR (is_date[24] AND TRY_CAST(substr(f[24], 1, 10) AS DATE) IS NOT NULL))
         AND (f[25] = '' OR (is_date[25] AND TRY_CAST(substr(f[25], 1, 10) AS DATE) IS NOT NULL))
         AND (f[26] = '' OR (is_date[26] AND TRY_CAST(substr(f[26], 1, 10) AS DATE) IS NOT NULL))
         AND (f[27] = '' OR (is_date[27] AND TRY_CAST(substr(f[27], 1, 10) AS DATE) IS NOT NULL))
         AND (f[38] = '' OR (regexp_full_match(f[38], '^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$') AND TRY_CAST(f[38] AS DOUBLE) IS NOT NULL)) THEN 'accepted'
                 ELSE 'invalid' END AS status
  FROM (SELECT * FROM split_records WHERE feed = 'eligibility')),
c_medical AS (
  SELECT *, CASE WHEN regexp_full_match(value, '[ \t\r\n]*') THEN 'skipped'
                 WHEN len(f) < 71 THEN 'short'
                 WHEN (f[15] = '' OR (is_date[15] AND TRY_CAST(substr(f[15], 1, 10) AS DATE) IS NOT NULL))
         AND (f[46] = '' OR (regexp_full_match(f[46], '^[-+]?[0-9]+$') AND TRY_CAST(f[46] AS INTEGER) IS NOT NULL))
         AND (f[47] = '' OR (regexp_full_match(f[47], '^[-+]?[0-9]+$') AND TRY_CAST(f[47] AS INTEGER) IS NOT NULL))
         AND (f[48] = '' OR (is_date[48] AND TRY_CAST(substr(f[48], 1, 10) AS DATE) IS NOT NULL))
         AND (f[49] = '' OR (is_date[49] AND TRY_CAST(substr(f[49], 1, 10) AS DATE) IS NOT NULL))
         AND (f[50] = '' OR (is_date[50] AND TRY_CAST(substr(f[50], 1, 10) AS DATE) IS NOT NULL))
         AND (f[51] = '' OR (regexp_full_match(f[51], '^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$') AND TRY_CAST(f[51] AS FLOAT) IS NOT NULL))
         AND (f[52] = '' OR (regexp_full_match(f[52], '^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$') AND TRY_CAST(f[52] AS FLOAT) IS NOT NULL))
         AND (f[53] = '' OR (regexp_full_match(f[53], '^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$') AND TRY_CAST(f[53] AS FLOAT) IS NOT NULL)) THEN 'accepted'
                 ELSE 'invalid' END AS status
  FROM (SELECT * FROM split_records WHERE feed = 'medical')),
c_pharmacy AS (
  SELECT *, CASE WHEN regexp_full_match(value, '[ \t\r\n]*') THEN 'skipped'
                 WHEN len(f) < 44 THEN 'short'
                 WHEN (f[13] = '' OR (is_date[13] AND TRY_CAST(substr(f[13], 1, 10) AS DATE) IS NOT NULL))
         AND (f[19] = '' OR (is_date[19] AND TRY_CAST(substr(f[19], 1, 10) AS DATE) IS NOT NULL))
         AND (f[20] = '' OR (is_date[20] AND TRY_CAST(substr(f[20], 1, 10) AS DATE) IS NOT NULL))
         AND (f[21] = '' OR (is_date[21] AND TRY_CAST(substr(f[21], 1, 10) AS DATE) IS NOT NULL))
         AND (f[27] = '' OR (regexp_full_match(f[27], '^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$') AND TRY_CAST(f[27] AS DOUBLE) IS NOT NULL))
         AND (f[28] = '' OR (regexp_full_match(f[28], '^[-+]?[0-9]+$') AND TRY_CAST(f[28] AS INTEGER) IS NOT NULL))
         AND (f[31] = '' OR (regexp_full_match(f[31], '^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$') AND TRY_CAST(f[31] AS FLOAT) IS NOT NULL))
         AND (f[32] = '' OR (regexp_full_match(f[32], '^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$') AND TRY_CAST(f[32] AS FLOAT) IS NOT NULL))
         AND (f[33] = '' OR (regexp_full_match(f[33], '^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$') AND TRY_CAST(f[33] AS FLOAT) IS NOT NULL))
         AND (f[34] = '' OR (regexp_full_match(f[34], '^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$') AND TRY_CAST(f[34] AS FLOAT) IS NOT NULL)) THEN 'accepted'
                 ELSE 'invalid' END AS status
  FROM (SELECT * FROM split_records WHERE feed = 'pharmacy')),
all_records AS (
SELECT record_id, feed, file_name, status FROM c_eligibility
UNION ALL
SELECT record_id, feed, file_name, status FROM c_medical
UNION ALL
SELECT record_id, feed, file_name, status FROM c_pharmacy)
SELECT file_name, feed, count(*) AS records, count_if(status = 'accepted') AS accepted,
       count_if(status IN ('invalid', 'short')) AS rejected,
       count_if(status = 'skipped') AS skipped
FROM all_records GROUP BY file_name, feed
