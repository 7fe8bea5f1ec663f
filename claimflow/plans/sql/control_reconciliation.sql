-- Declared against received record counts per delivered file.
WITH declared AS (
  SELECT file_name, feed,
         CASE WHEN json_valid(control)
                   AND json_type(control, '$.declared_records') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(control, '$.declared_records') AS BIGINT) END
           AS declared_records
  FROM feed_files),
actual AS (SELECT file_name, count(*) AS n FROM feed_records GROUP BY file_name)
SELECT d.file_name, d.feed, d.declared_records, coalesce(a.n, 0) AS actual_records,
       CASE WHEN d.declared_records IS NULL THEN 'bad_control'
            WHEN d.declared_records = coalesce(a.n, 0) THEN 'ok' ELSE 'count_mismatch' END
         AS status
FROM declared d LEFT JOIN actual a USING (file_name)
