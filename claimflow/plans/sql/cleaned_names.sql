-- Names without quotes and brackets, spaces trimmed; member key joined with '|'.
SELECT dw_record_id,
       trim(replace(replace(replace(mbr_first_name, '"', ''), '[', ''), ']', ''), ' ')
         AS first_name_clean,
       trim(replace(replace(replace(mbr_last_name, '"', ''), '[', ''), ']', ''), ' ')
         AS last_name_clean,
       dw_member_id || '|' || mbr_id AS member_key
FROM member_spans
