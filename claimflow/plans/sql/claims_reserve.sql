-- Chain-ladder estimate of what each service month will still cost.
WITH line AS (
  SELECT DISTINCT dw_record_id, svc_service_frm_date AS served, rev_paid_date AS paid_on, rev_paid_amt
  FROM medical_lines
  WHERE svc_service_frm_date BETWEEN DATE '2009-10-01' AND DATE '2014-09-30'
    AND rev_paid_date <= DATE '2014-09-30' AND rev_paid_amt IS NOT NULL),
months AS (
  SELECT CAST(m AS DATE) AS month, CAST(date_diff('month', m, TIMESTAMP '2014-09-01') AS INT) AS age
  FROM generate_series(TIMESTAMP '2009-10-01', TIMESTAMP '2014-09-01', INTERVAL 1 MONTH) t(m)),
ages AS (SELECT CAST(k AS INT) AS k FROM range(60) t(k)),
cumulative AS (
  SELECT m.month, m.age, a.k, coalesce(sum(CAST(l.rev_paid_amt AS DOUBLE)), 0.0) AS paid
  FROM months m JOIN ages a ON a.k <= m.age
  LEFT JOIN line l ON date_trunc('month', l.served) = m.month
                  AND date_diff('month', l.served, l.paid_on) <= a.k
  GROUP BY ALL),
factors AS (
  SELECT c.k, CASE WHEN sum(c.paid) > 0 AND sum(n.paid) > 0 THEN sum(n.paid) / sum(c.paid) ELSE 1 END AS f
  FROM cumulative c JOIN cumulative n ON n.month = c.month AND n.k = c.k + 1
  GROUP BY c.k),
completed AS (
  SELECT c.month, c.age, c.paid,
         1 / coalesce((SELECT product(f) FROM factors WHERE factors.k >= c.age), 1) AS completion
  FROM cumulative c WHERE c.k = c.age)
SELECT month AS service_month, age, paid, completion, paid / completion AS ultimate,
       round(paid / completion - paid, 2) AS outstanding
FROM completed
