-- Member-months per plan and cycle year.
WITH months AS (
  SELECT CAST(m AS DATE) AS first_day, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS last_day
  FROM generate_series(TIMESTAMP '2009-10-01', TIMESTAMP '2014-09-01', INTERVAL 1 MONTH) t(m))
SELECT s.ins_plan_id,
       CAST(year(m.first_day) + CASE WHEN month(m.first_day) >= 10 THEN 1 ELSE 0 END AS INT) AS cycle_year,
       count(DISTINCT row(s.dw_member_id, m.first_day)) AS member_months
FROM member_spans s JOIN months m
  ON s.ins_med_eff_date <= m.last_day AND s.ins_med_term_date >= m.first_day
GROUP BY ALL
