-- Birth dates as epoch milliseconds at UTC midnight and back as text.
SELECT dw_record_id, mbr_dob,
       CAST(date_diff('day', DATE '1970-01-01', mbr_dob) AS BIGINT) * 86400000 AS dob_millis,
       strftime(mbr_dob, '%Y-%m-%d') AS dob_text
FROM member_spans
