-- Claims of members absent from eligibility, per source and employer group.
SELECT 'medical' AS source, ins_emp_group_id, count(*) AS lines,
       count(DISTINCT dw_member_id) AS members,
       coalesce(sum(CAST(rev_paid_amt AS DOUBLE)), 0.0) AS paid
FROM medical_lines WHERE dw_member_id NOT IN (SELECT dw_member_id FROM member_spans)
GROUP BY ins_emp_group_id
UNION ALL
SELECT 'pharmacy', ins_emp_group_id, count(*), count(DISTINCT dw_member_id),
       coalesce(sum(CAST(rev_paid_amt AS DOUBLE)), 0.0)
FROM rx_fills WHERE dw_member_id NOT IN (SELECT dw_member_id FROM member_spans)
GROUP BY ins_emp_group_id
