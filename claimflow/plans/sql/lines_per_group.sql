-- Lines, paid, largest paid and largest quantity per employer group.
SELECT ins_emp_group_id, count(*) AS lines, sum(CAST(rev_paid_amt AS DOUBLE)) AS paid,
       max(rev_paid_amt) AS max_paid, max(svc_service_qty) AS max_qty
FROM medical_lines GROUP BY ins_emp_group_id
