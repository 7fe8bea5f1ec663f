-- Distinct members numbered 1..N in ascending key order.
SELECT dw_member_id, row_number() OVER (ORDER BY dw_member_id) AS int_member_id
FROM (SELECT DISTINCT dw_member_id FROM member_spans WHERE dw_member_id IS NOT NULL)
