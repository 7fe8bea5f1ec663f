-- Distinct rows of span member lists and fill member lists padded with NULL.
SELECT dw_member_id, ins_emp_group_id, ins_plan_id FROM member_spans
UNION
SELECT dw_member_id, ins_emp_group_id, CAST(NULL AS VARCHAR) FROM rx_fills
