-- Control record fields; invalid JSON gives NULLs, a wrongly typed value NULL in its column.
SELECT file_name, feed,
       CASE WHEN j AND json_type(control, '$.feed') = 'VARCHAR'
            THEN json_extract_string(control, '$.feed') END AS ctl_feed,
       CASE WHEN j AND json_type(control, '$.declared_records') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(control, '$.declared_records') AS BIGINT) END
         AS declared_records,
       CASE WHEN j AND json_type(control, '$.cycle_end') = 'VARCHAR'
            THEN TRY_CAST(json_extract_string(control, '$.cycle_end') AS DATE) END AS cycle_end,
       CASE WHEN j AND json_type(control, '$.sender.id') = 'VARCHAR'
            THEN json_extract_string(control, '$.sender.id') END AS sender_id,
       CASE WHEN j AND json_type(control, '$.sender.batch') = 'VARCHAR'
            THEN json_extract_string(control, '$.sender.batch') END AS batch
FROM (SELECT *, json_valid(control) AS j FROM feed_files)
