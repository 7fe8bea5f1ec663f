-- Enrolled members, paid and paid per member for each cycle month.
WITH months AS (
  SELECT CAST(m AS DATE) AS month
  FROM generate_series(TIMESTAMP '2009-10-01', TIMESTAMP '2014-09-01', INTERVAL 1 MONTH) t(m)),
enrolled AS (
  SELECT mo.month, count(DISTINCT s.dw_member_id) AS members
  FROM months mo JOIN member_spans s
    ON s.ins_med_eff_date IS NOT NULL AND s.ins_med_term_date IS NOT NULL
   AND s.ins_med_eff_date <= CAST(mo.month + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
   AND s.ins_med_term_date >= mo.month
  GROUP BY mo.month),
paid AS (
  SELECT CAST(date_trunc('month', svc_service_frm_date) AS DATE) AS month,
         sum(CAST(rev_paid_amt AS DOUBLE)) AS paid
  FROM medical_lines WHERE svc_service_frm_date IS NOT NULL GROUP BY 1)
SELECT mo.month, coalesce(e.members, 0) AS members, coalesce(p.paid, 0.0) AS paid,
       CASE WHEN coalesce(e.members, 0) > 0 THEN coalesce(p.paid, 0.0) / e.members END AS pmpm
FROM months mo LEFT JOIN enrolled e USING (month) LEFT JOIN paid p USING (month)
