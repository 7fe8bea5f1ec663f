-- Enrolled members, paid and paid per member per employer group and cycle month.
WITH months AS (
  SELECT CAST(m AS DATE) AS month
  FROM generate_series(TIMESTAMP '2009-10-01', TIMESTAMP '2014-09-01', INTERVAL 1 MONTH) t(m)),
enrolled AS (
  SELECT s.ins_emp_group_id AS g, mo.month, count(DISTINCT s.dw_member_id) AS members
  FROM months mo JOIN member_spans s
    ON s.ins_med_eff_date IS NOT NULL AND s.ins_med_term_date IS NOT NULL
   AND s.ins_med_eff_date <= CAST(mo.month + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
   AND s.ins_med_term_date >= mo.month
  GROUP BY 1, 2),
paid AS (
  SELECT ins_emp_group_id AS g, CAST(date_trunc('month', svc_service_frm_date) AS DATE) AS month,
         coalesce(sum(CAST(rev_paid_amt AS DOUBLE)), 0.0) AS paid
  FROM medical_lines
  WHERE svc_service_frm_date >= DATE '2009-10-01' AND svc_service_frm_date < DATE '2014-10-01'
  GROUP BY 1, 2)
SELECT coalesce(e.g, p.g) AS ins_emp_group_id, coalesce(e.month, p.month) AS month,
       coalesce(e.members, 0) AS members, coalesce(p.paid, 0.0) AS paid,
       CASE WHEN coalesce(e.members, 0) > 0 THEN coalesce(p.paid, 0.0) / e.members END AS pmpm
FROM enrolled e FULL JOIN paid p ON e.g IS NOT DISTINCT FROM p.g AND e.month = p.month
