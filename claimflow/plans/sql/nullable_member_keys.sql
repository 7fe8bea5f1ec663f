-- Record and member keys, unchanged.
SELECT dw_record_id, dw_member_id FROM member_spans
