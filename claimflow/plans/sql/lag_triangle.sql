-- Paid by service month and payment lag in months, with cumulative paid.
WITH cells AS (
  SELECT CAST(date_trunc('month', svc_service_frm_date) AS DATE) AS service_month,
         CAST((year(rev_paid_date) * 12 + month(rev_paid_date))
              - (year(svc_service_frm_date) * 12 + month(svc_service_frm_date)) AS INTEGER)
           AS lag_months,
         count(*) AS lines, coalesce(sum(CAST(rev_paid_amt AS DOUBLE)), 0.0) AS paid
  FROM medical_lines
  WHERE svc_service_frm_date IS NOT NULL AND rev_paid_date IS NOT NULL
  GROUP BY 1, 2)
SELECT *, sum(paid) OVER (PARTITION BY service_month ORDER BY lag_months
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_paid
FROM cells
