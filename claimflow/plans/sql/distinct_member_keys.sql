-- Distinct members with medical claim lines.
SELECT DISTINCT dw_member_id FROM medical_lines
