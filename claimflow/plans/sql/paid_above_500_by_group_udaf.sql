-- Pharmacy paid strictly above 500 per employer group, 0 when none.
SELECT ins_emp_group_id,
       coalesce(sum(CASE WHEN CAST(rev_paid_amt AS DOUBLE) > 500
                         THEN CAST(rev_paid_amt AS DOUBLE) END), 0.0) AS paid_above_500
FROM rx_fills GROUP BY ins_emp_group_id
