-- Members, lines and paid per plan type.
SELECT ins_plan_type_code, count(DISTINCT dw_member_id) AS members, count(*) AS lines,
       coalesce(sum(CAST(rev_paid_amt AS DOUBLE)), 0.0) AS paid
FROM medical_lines GROUP BY ins_plan_type_code
