-- Enrollment continuity per member over the cycle months.
WITH months AS (
  SELECT CAST(m AS DATE) AS month
  FROM generate_series(TIMESTAMP '2009-10-01', TIMESTAMP '2014-09-01', INTERVAL 1 MONTH) t(m)),
covered AS (
  SELECT DISTINCT s.dw_member_id, mo.month
  FROM months mo JOIN member_spans s
    ON s.ins_med_eff_date IS NOT NULL AND s.ins_med_term_date IS NOT NULL
   AND s.ins_med_eff_date <= CAST(mo.month + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
   AND s.ins_med_term_date >= mo.month),
flagged AS (
  SELECT c.*, NOT EXISTS (SELECT 1 FROM covered p WHERE p.dw_member_id = c.dw_member_id
                          AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)) AS starts
  FROM covered c)
SELECT dw_member_id, min(month) AS first_month, max(month) AS last_month,
       count(*) AS covered_months,
       (year(max(month)) * 12 + month(max(month))) - (year(min(month)) * 12 + month(min(month)))
         + 1 - count(*) AS gap_months,
       count_if(starts) - 1 AS gaps
FROM flagged GROUP BY dw_member_id
