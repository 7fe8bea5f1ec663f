-- Span member lists stacked with fill member lists padded with ''.
SELECT dw_member_id, ins_emp_group_id, ins_plan_id FROM member_spans
UNION ALL
SELECT dw_member_id, ins_emp_group_id, '' FROM rx_fills
