-- Lines and paid per paid month and employer group.
SELECT CAST(date_trunc('month', rev_paid_date) AS DATE) AS paid_month, ins_emp_group_id,
       count(*) AS lines, coalesce(sum(CAST(rev_paid_amt AS DOUBLE)), 0.0) AS paid
FROM medical_lines WHERE rev_paid_date IS NOT NULL GROUP BY 1, 2
