-- Run parameters added to every eligibility row.
SELECT dw_record_id, 'Commercial' AS client_type, DATE '2009-10-01' AS cycle_start,
       DATE '2014-09-30' AS cycle_end, 'eligibility' AS source_feed
FROM member_spans
