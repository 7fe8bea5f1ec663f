-- Medical lines of known members with their dense member id.
SELECT m.*, i.int_member_id
FROM medical_lines m
JOIN (SELECT dw_member_id, row_number() OVER (ORDER BY dw_member_id) AS int_member_id
      FROM (SELECT DISTINCT dw_member_id FROM member_spans)) i USING (dw_member_id)
